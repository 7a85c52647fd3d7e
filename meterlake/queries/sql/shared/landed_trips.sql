SELECT *
FROM complete_trips
WHERE source_key IN (
    SELECT printf('year=2024/month=%02d/yellow_tripdata_2024-%02d.parquet', m, m)
    FROM range(1, 9) months(m))
