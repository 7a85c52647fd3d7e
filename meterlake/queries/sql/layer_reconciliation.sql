WITH flagged AS (
    SELECT source_key, CASE WHEN NOT isnan(t.total_amount) THEN t.total_amount END AS revenue,
           u.row_pos IS NOT NULL AS is_usable, c.row_pos IS NOT NULL AS is_kept
    FROM trips t
    LEFT JOIN usable_trips u USING (source_key, row_pos)
    LEFT JOIN complete_trips c USING (source_key, row_pos))
SELECT source_key, count(*) AS bronze_rows, count(*) FILTER (is_usable) AS usable_rows,
       count(*) FILTER (is_kept) AS silver_rows, coalesce(sum(revenue), 0) AS bronze_revenue,
       coalesce(sum(revenue) FILTER (is_kept), 0) AS silver_revenue,
       coalesce(sum(revenue) FILTER (NOT is_kept), 0) AS lost_revenue,
       silver_rows / bronze_rows AS kept_share
FROM flagged
GROUP BY source_key
