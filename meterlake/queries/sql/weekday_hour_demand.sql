SELECT pulocationid, isodow(tpep_pickup_datetime) - 1 AS day_of_week,
       hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share,
       avg(fare_amount) AS avg_fare
FROM complete_trips
GROUP BY 1, 2, 3
