WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY source_key, row_pos) AS number,
           CAST(tpep_pickup_datetime AS DATE) AS date
    FROM complete_trips
    WHERE regexp_full_match(source_key, 'year=202[34]/month=(0[1-9]|1[0-2])/.*')
      AND source_key[20:] = 'yellow_tripdata_' || source_key[6:9] || '-' || source_key[17:18] || '.parquet')
SELECT warehouse_table, year, month, date, location_id, pulocationid, dolocationid, total_trips,
       total_revenue, avg_fare_per_trip
FROM (
    SELECT 'TotalAggregatedFact' AS warehouse_table, year(date) AS year, month(date) AS month,
           count(*) AS total_trips, sum(total_amount) AS total_revenue,
           avg(fare_amount) AS avg_fare_per_trip
    FROM kept GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'LocationAggregatedFact' AS warehouse_table, pulocationid, count(*) AS total_trips,
           sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare_per_trip
    FROM kept GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT 'TimeDimension' AS warehouse_table, date, year(date) AS year, month(date) AS month
    FROM kept
    UNION ALL BY NAME
    SELECT 'LocationDimension' AS warehouse_table, min(number) AS location_id, pulocationid,
           dolocationid
    FROM kept GROUP BY ALL)
