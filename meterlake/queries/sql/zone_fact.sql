SELECT pulocationid, count(vendorid) AS total_trips,
       sum(total_amount) AS total_revenue, sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_per_trip
FROM usable_trips
WHERE pulocationid IS NOT NULL
GROUP BY ALL
