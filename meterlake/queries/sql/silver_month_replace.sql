WITH folders AS (
    SELECT left(source_key, 19) AS month_folder, max(source_key) AS source_key,
           count(DISTINCT trips.source_key) > 1 AS replaced
    FROM trips
    WHERE regexp_matches(source_key, '^year=[0-9]{4}/month=[0-9]{2}/')
      AND ends_with(source_key, '.parquet')
    GROUP BY 1)
SELECT month_folder, source_key, replaced, count(row_pos) AS silver_rows,
       coalesce(sum(total_amount), 0) AS total_revenue
FROM folders LEFT JOIN complete_trips USING (source_key)
GROUP BY ALL
