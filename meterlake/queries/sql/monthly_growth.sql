WITH months AS (
    SELECT date_trunc('month', tpep_pickup_datetime) AS start, count(*) AS trips,
           sum(total_amount) AS revenue
    FROM complete_trips
    GROUP BY ALL)
SELECT year(m.start) AS year, month(m.start) AS month, m.trips, m.revenue,
       m.trips / p.trips AS trips_vs_prev_month,
       CASE WHEN p.revenue >= 0.005 THEN m.revenue / p.revenue END AS revenue_vs_prev_month,
       m.trips / y.trips AS trips_vs_prev_year,
       CASE WHEN y.revenue >= 0.005 THEN m.revenue / y.revenue END AS revenue_vs_prev_year
FROM months m
LEFT JOIN months p ON p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.start = m.start - INTERVAL 1 YEAR
