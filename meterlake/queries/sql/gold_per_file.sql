SELECT source_key, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month,
       count(vendorid) AS total_trips,
       sum(total_amount) AS total_revenue,
       sum(fare_amount) AS total_fare,
       coalesce(sum(tip_amount) FILTER (NOT isnan(tip_amount)), 0) AS total_tips,
       coalesce(sum(tolls_amount) FILTER (NOT isnan(tolls_amount)), 0) AS total_tolls,
       coalesce(sum(congestion_surcharge) FILTER (NOT isnan(congestion_surcharge)), 0)
           AS total_congestion_surcharge,
       coalesce(sum(airport_fee) FILTER (NOT isnan(airport_fee)), 0) AS total_airport_fee,
       avg(trip_distance) AS avg_trip_distance,
       avg(fare_amount) AS avg_fare_per_trip
FROM usable_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
