WITH sets AS (
    SELECT * EXCLUDE (source_key, row_pos), min({'key': source_key, 'pos': row_pos}) AS first_row,
           count(*) AS copies, count(DISTINCT source_key) AS files
    FROM trips
    GROUP BY ALL)
SELECT first_row.key AS source_key, first_row.pos AS row_pos, copies, files,
       CASE WHEN NOT isnan(total_amount) THEN total_amount * (copies - 1) ELSE 0 END
           AS surplus_revenue
FROM sets
WHERE copies > 1
