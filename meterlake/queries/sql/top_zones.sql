WITH ranked AS (
    SELECT date_trunc('month', tpep_pickup_datetime) AS start, pulocationid, count(*) AS trips,
           sum(total_amount) AS revenue,
           count(*) / sum(count(*)) OVER (PARTITION BY start) AS trip_share,
           row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, pulocationid) AS zone_rank
    FROM complete_trips
    GROUP BY 1, 2)
SELECT year(m.start) AS year, month(m.start) AS month, m.zone_rank, m.pulocationid, m.trips,
       m.revenue, m.trip_share, p.zone_rank AS previous_rank
FROM ranked m
LEFT JOIN ranked p ON p.pulocationid = m.pulocationid AND p.start = m.start - INTERVAL 1 MONTH
WHERE m.zone_rank <= 10
