SELECT year(day) AS year, month(day) AS month,
       strftime(day, 'yellow_tripdata_%Y-%m.parquet') AS file_name,
       strftime(day, 'bronze/year=%Y/month=%m/') || file_name AS bronze_key
FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) months(day)
WHERE bronze_key NOT IN (SELECT object_key FROM lake_objects)
