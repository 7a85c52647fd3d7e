SELECT *
FROM complete_trips
WHERE starts_with(source_key, 'year=2024/') AND contains(source_key, 'month=')
  AND ends_with(source_key, '.parquet')
