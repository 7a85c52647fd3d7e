WITH counts AS (
    SELECT pulocationid, month(tpep_pickup_datetime) AS month, count(*) AS n
    FROM complete_trips
    WHERE year(tpep_pickup_datetime) IN (2023, 2024)
    GROUP BY ALL),
grid AS (SELECT DISTINCT pulocationid, unnest(range(1, 13)) AS month FROM counts),
calendar AS (SELECT month(date) AS month, count(*) AS days FROM dashboard_days GROUP BY ALL)
SELECT pulocationid, month, coalesce(n, 0) AS trips, trips / days AS trips_per_day,
       trips_per_day / (sum(n) OVER (PARTITION BY pulocationid) / 731) AS seasonal_index,
       row_number() OVER (PARTITION BY pulocationid ORDER BY trips_per_day DESC, month) = 1
           AS is_peak
FROM grid JOIN calendar USING (month) LEFT JOIN counts USING (pulocationid, month)
