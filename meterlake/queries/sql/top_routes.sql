SELECT pulocationid,
       row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid)
           AS route_rank,
       dolocationid, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance,
       avg(fare_amount) AS avg_fare_per_trip
FROM complete_trips
GROUP BY pulocationid, dolocationid
QUALIFY route_rank <= 3
