WITH fares AS (
    SELECT source_key, row_pos, pulocationid, dolocationid, fare_amount
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND isfinite(fare_amount) AND fare_amount > 0),
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[(route_trips + 1) // 2] AS median_fare
    FROM fares
    GROUP BY 1, 2)
SELECT fares.*, median_fare, route_trips
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND fare_amount > 3 * median_fare + 0.005
