WITH starts AS (
    SELECT pulocationid AS zone_id, hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS n
    FROM complete_trips
    GROUP BY ALL),
ends AS (
    SELECT dolocationid AS zone_id, hour(tpep_dropoff_datetime) AS hour_of_day, count(*) AS n
    FROM complete_trips
    GROUP BY ALL)
SELECT zone_id, hour_of_day, coalesce(starts.n, 0) AS pickups, coalesce(ends.n, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM starts FULL JOIN ends USING (zone_id, hour_of_day)
