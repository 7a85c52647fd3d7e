WITH flagged AS (
    SELECT *, month(tpep_pickup_datetime) = 12 AS is_holiday,
           count(DISTINCT tpep_pickup_datetime::DATE) FILTER (is_holiday) OVER () AS holidays,
           count(DISTINCT tpep_pickup_datetime::DATE) FILTER (NOT is_holiday) OVER () AS other_days
    FROM complete_trips)
SELECT pulocationid, count(*) FILTER (is_holiday) AS holiday_trips,
       count(*) FILTER (NOT is_holiday) AS regular_trips,
       holiday_trips / nullif(max(holidays), 0) AS holiday_trips_per_day,
       regular_trips / nullif(max(other_days), 0) AS regular_trips_per_day,
       avg(fare_amount) FILTER (is_holiday) AS holiday_avg_fare,
       avg(fare_amount) FILTER (NOT is_holiday) AS regular_avg_fare,
       holiday_trips_per_day / nullif(regular_trips_per_day, 0) AS holiday_lift
FROM flagged
GROUP BY pulocationid
