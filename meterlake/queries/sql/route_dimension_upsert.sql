WITH numbered AS (
    SELECT pulocationid, dolocationid, starts_with(source_key, 'year=2024/') AS is_stored,
           row_number() OVER (PARTITION BY is_stored ORDER BY source_key, row_pos) AS n
    FROM complete_trips),
routes AS (
    SELECT pulocationid, dolocationid, min(n) FILTER (is_stored) AS stored_id, min(n) AS first_seen
    FROM numbered
    GROUP BY ALL)
SELECT coalesce(stored_id, coalesce(max(stored_id) OVER (), 0)
           + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_seen)) AS location_id,
       pulocationid, dolocationid, stored_id IS NULL AS is_new
FROM routes
