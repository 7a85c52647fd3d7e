SELECT b.object_key AS bronze_key, replace(b.object_key, 'bronze/', 'silver/') AS silver_key,
       b.size_bytes,
       CASE WHEN s.object_key IS NULL THEN 'missing'
            WHEN s.modified_at < b.modified_at THEN 'stale'
            ELSE 'current' END AS state
FROM lake_objects b
LEFT JOIN lake_objects s ON s.object_key = replace(b.object_key, 'bronze/', 'silver/')
WHERE starts_with(b.object_key, 'bronze/year=2024/') AND contains(b.object_key, 'month=')
  AND ends_with(b.object_key, '.parquet')
