WITH days AS (
    SELECT date, count(row_pos) AS trips,
           CASE WHEN date BETWEEN DATE '2023-01-04' AND DATE '2024-12-28'
                THEN avg(count(row_pos)) OVER (
                    ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
           END AS trend
    FROM dashboard_days LEFT JOIN complete_trips ON tpep_pickup_datetime::DATE = date
    GROUP BY date),
factors AS (
    SELECT isodow(date) AS weekday, avg(trips / trend) AS factor
    FROM days
    WHERE trend > 0
    GROUP BY ALL),
indexes AS (
    SELECT weekday, factor / nullif(avg(factor) OVER (), 0) AS weekday_index
    FROM factors
    QUALIFY count(*) OVER () = 7)
SELECT date, trips, trend, weekday_index, trips / nullif(weekday_index, 0) AS adjusted_trips
FROM days LEFT JOIN indexes ON weekday = isodow(date)
