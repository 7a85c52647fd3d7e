WITH wanted AS (
    SELECT 2024::BIGINT AS year, month,
           printf('year=2024/month=%02d/yellow_tripdata_2024-%02d.parquet', month, month)
               AS landing_key,
           'bronze/' || landing_key IN (SELECT object_key FROM lake_objects) AS is_listed
    FROM range(1, 9) months(month))
SELECT year, month, landing_key,
       CASE WHEN is_listed THEN 'skipped' WHEN count(row_pos) > 0 THEN 'landed' ELSE 'failed' END
           AS status,
       CASE WHEN is_listed THEN 0 ELSE count(row_pos) END AS rows_landed
FROM wanted LEFT JOIN trips ON source_key = landing_key
GROUP BY year, month, landing_key, is_listed
