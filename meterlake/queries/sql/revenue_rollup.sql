SELECT CASE grouping(year, month, pulocationid)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, pulocationid, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_per_trip
FROM (SELECT *, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month
      FROM complete_trips)
GROUP BY ROLLUP (year, month, pulocationid)
HAVING count(*) > 0
