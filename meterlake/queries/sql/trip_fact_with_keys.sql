WITH numbered AS (
    SELECT *, tpep_pickup_datetime::DATE AS date,
           row_number() OVER (ORDER BY source_key, row_pos) AS n
    FROM complete_trips)
SELECT source_key, row_pos, date, isodow(date) - 1 AS day_of_week, month(date) AS month,
       year(date) AS year,
       CASE WHEN month(date) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag,
       min(n) OVER (PARTITION BY pulocationid, dolocationid) AS location_id,
       trip_distance, fare_amount, total_amount
FROM numbered
