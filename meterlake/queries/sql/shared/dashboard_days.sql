SELECT day::DATE AS date
FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
