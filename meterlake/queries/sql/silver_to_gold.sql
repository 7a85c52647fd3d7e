WITH numbered AS (
    SELECT *, tpep_pickup_datetime::DATE AS date,
           row_number() OVER (ORDER BY source_key, row_pos) AS n
    FROM silver_trips),
gold AS (
    SELECT 'total_aggregated' AS gold_table, year(date) AS year, month(date) AS month,
           count(*) AS total_trips, sum(total_amount) AS total_revenue,
           sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
           sum(tolls_amount) AS total_tolls,
           sum(congestion_surcharge) AS total_congestion_surcharge,
           sum(airport_fee) AS total_airport_fee, avg(trip_distance) AS avg_trip_distance,
           avg(fare_amount) AS avg_fare_per_trip
    FROM numbered
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'location_aggregated' AS gold_table, pulocationid, count(*) AS total_trips,
           sum(total_amount) AS total_revenue, sum(fare_amount) AS total_fare,
           avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_per_trip
    FROM numbered
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT 'time_dimension' AS gold_table, date, isodow(date) - 1 AS day_of_week,
           month(date) AS month, year(date) AS year,
           CASE WHEN month(date) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag
    FROM numbered
    UNION ALL BY NAME
    SELECT 'location_dimension' AS gold_table, min(n) AS location_id, pulocationid, dolocationid
    FROM numbered
    GROUP BY ALL)
SELECT gold_table, year, month, date, day_of_week, holiday_flag, location_id, pulocationid,
       dolocationid, total_trips, total_revenue, total_fare, total_tips, total_tolls,
       total_congestion_surcharge, total_airport_fee, avg_trip_distance, avg_fare_per_trip
FROM gold
