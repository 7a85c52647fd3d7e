SELECT *
FROM trips
WHERE NOT isnan(fare_amount) AND NOT isnan(total_amount) AND NOT isnan(trip_distance)
