SELECT *
FROM silver_trips
