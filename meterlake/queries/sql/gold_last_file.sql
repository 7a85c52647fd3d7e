SELECT source_key, pulocationid, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_per_trip
FROM complete_trips
WHERE source_key = (
    SELECT max(source_key)
    FROM trips
    WHERE starts_with(source_key, 'year=2024/') AND contains(source_key, 'month=')
      AND ends_with(source_key, '.parquet'))
GROUP BY ALL
