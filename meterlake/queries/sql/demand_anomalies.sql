WITH counts AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS date, count(*) AS trips
    FROM complete_trips
    GROUP BY ALL),
grid AS (
    SELECT pulocationid, unnest((SELECT list(date) FROM dashboard_days)) AS date
    FROM (SELECT DISTINCT pulocationid FROM counts)),
days AS (
    SELECT pulocationid, date, coalesce(counts.trips, 0) AS trips,
           avg(coalesce(counts.trips, 0)) OVER (
               PARTITION BY pulocationid, isodow(date) ORDER BY date
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS expected_trips
    FROM grid LEFT JOIN counts USING (pulocationid, date))
SELECT *, CASE WHEN trips >= 2 * expected_trips + 3 THEN 'surge'
               WHEN trips <= 0.5 * expected_trips - 3 THEN 'slump' END AS direction
FROM days
WHERE date >= DATE '2023-02-26' AND direction IS NOT NULL
