SELECT split_part(object_key, '/', 1) AS layer,
       try_cast(regexp_extract(object_key, '^[^/]*/year=([0-9]{4})/month=[0-9]{2}/', 1) AS BIGINT)
           AS year,
       try_cast(regexp_extract(object_key, '^[^/]*/year=[0-9]{4}/month=([0-9]{2})/', 1) AS BIGINT)
           AS month,
       count(*) AS objects, count(*) FILTER (ends_with(object_key, '.parquet')) AS parquet_files,
       count(*) FILTER (size_bytes = 0) AS empty_objects, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified_at
FROM lake_objects
GROUP BY ALL
