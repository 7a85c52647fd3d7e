WITH counts AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS date, count(*) AS trips
    FROM complete_trips
    GROUP BY ALL),
grid AS (
    SELECT pulocationid, unnest((SELECT list(date) FROM dashboard_days)) AS date
    FROM (SELECT DISTINCT pulocationid FROM counts)),
days AS (
    SELECT pulocationid, date, coalesce(trips, 0) AS actual,
           avg(coalesce(trips, 0)) OVER (
               PARTITION BY pulocationid, isodow(date) ORDER BY date
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS forecast
    FROM grid LEFT JOIN counts USING (pulocationid, date))
SELECT pulocationid, sum(actual)::BIGINT AS actual_trips, sum(forecast) AS forecast_trips,
       avg(abs(forecast - actual)) AS mean_abs_error, sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape
FROM days
WHERE year(date) = 2024
GROUP BY pulocationid
