SELECT source_key, year(tpep_pickup_datetime) AS pickup_year,
       month(tpep_pickup_datetime) AS pickup_month,
       CASE WHEN regexp_matches(source_key, '^year=[0-9]{4}/month=[0-9]{2}/')
            THEN 12 * (source_key[6:9]::BIGINT - pickup_year)
                 + source_key[17:18]::BIGINT - pickup_month END AS months_late,
       count(*) AS trips,
       coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0) AS total_revenue
FROM trips
GROUP BY 1, 2, 3
