WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY row_pos) AS n FROM trips)
SELECT source_key, min(n) AS location_id, pulocationid, dolocationid
FROM numbered
WHERE NOT isnan(fare_amount) AND NOT isnan(total_amount) AND NOT isnan(trip_distance)
GROUP BY ALL
