WITH days AS (
    SELECT date, count(row_pos) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM dashboard_days LEFT JOIN complete_trips ON tpep_pickup_datetime::DATE = date
    GROUP BY date)
SELECT *, avg(trips) OVER (ORDER BY date ROWS 6 PRECEDING) AS trips_7d_avg,
       sum(revenue) OVER (PARTITION BY year(date) ORDER BY date) AS revenue_ytd
FROM days
