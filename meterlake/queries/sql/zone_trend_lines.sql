WITH counts AS (
    SELECT pulocationid, date_diff('month', DATE '2023-01-01', tpep_pickup_datetime::DATE) AS x,
           count(*) AS y
    FROM complete_trips
    WHERE year(tpep_pickup_datetime) IN (2023, 2024)
    GROUP BY ALL),
grid AS (SELECT DISTINCT pulocationid, unnest(range(24)) AS x FROM counts)
SELECT pulocationid, sum(y)::BIGINT AS trips, regr_slope(coalesce(y, 0), x) AS slope,
       CASE WHEN var_pop(coalesce(y, 0)) > 0 THEN corr(coalesce(y, 0), x) ** 2 END AS r_squared
FROM grid LEFT JOIN counts USING (pulocationid, x)
GROUP BY pulocationid
