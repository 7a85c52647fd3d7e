SELECT year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month,
       count(*) AS total_trips, sum(total_amount) AS total_revenue,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
       sum(tolls_amount) AS total_tolls, sum(congestion_surcharge) AS total_congestion_surcharge,
       sum(airport_fee) AS total_airport_fee, avg(trip_distance) AS avg_trip_distance,
       avg(fare_amount) AS avg_fare_per_trip,
       CASE WHEN bool_and(starts_with(source_key, 'year=2023/')) THEN 'unchanged'
            WHEN bool_or(starts_with(source_key, 'year=2023/')) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM complete_trips
GROUP BY 1, 2
