WITH gaps AS (
    SELECT *, total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
               + improvement_surcharge + congestion_surcharge + airport_fee) AS gap
    FROM complete_trips)
SELECT vendorid, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month,
       count(*) AS trips, count(*) FILTER (gap > 0.005) AS trips_over,
       count(*) FILTER (gap < -0.005) AS trips_under,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS absolute_gap
FROM gaps
WHERE isfinite(gap)
GROUP BY ALL
