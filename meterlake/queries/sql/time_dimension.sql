WITH numbered AS (
    SELECT tpep_pickup_datetime::DATE AS date, row_number() OVER (ORDER BY source_key, row_pos) AS n
    FROM usable_trips)
SELECT date, isodow(date) - 1 AS day_of_week, month(date) AS month, year(date) AS year,
       CASE WHEN month(date) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag,
       row_number() OVER (ORDER BY min(n)) AS export_order
FROM numbered
GROUP BY date
