WITH timed AS (
    SELECT *,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 3600 AS hours,
           trip_distance > 0 AND trip_distance <= least(500, 100 * hours) AS is_plausible
    FROM complete_trips)
SELECT year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month, count(*) AS trips,
       count(*) FILTER (trip_distance <= 0) AS no_distance,
       count(*) FILTER (trip_distance > 500) AS too_far,
       count(*) FILTER (hours <= 0) AS no_duration,
       count(*) FILTER (hours > 0 AND trip_distance > 100 * hours) AS too_fast,
       count(*) FILTER (is_plausible) AS plausible_trips, avg(trip_distance) AS avg_trip_distance,
       avg(trip_distance) FILTER (is_plausible) AS plausible_avg_distance
FROM timed
GROUP BY ALL
