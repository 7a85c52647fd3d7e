SELECT min(n) AS location_id, pulocationid, dolocationid
FROM (SELECT *, row_number() OVER (ORDER BY source_key, row_pos) AS n FROM landed_trips)
GROUP BY ALL
