WITH states AS (
    SELECT source_key, row_pos,
           CASE WHEN COLUMNS(* EXCLUDE (source_key, row_pos)) IS NULL THEN 'null'
                WHEN typeof(COLUMNS(* EXCLUDE (source_key, row_pos))) = 'DOUBLE'
                 AND COLUMNS(* EXCLUDE (source_key, row_pos))::VARCHAR LIKE '%nan' THEN 'nan'
                ELSE 'present' END AS "\0"
    FROM trips),
cells AS (
    UNPIVOT states ON COLUMNS(* EXCLUDE (source_key, row_pos)) INTO NAME column_name VALUE state),
counted AS (
    SELECT *,
           count(*) FILTER (state <> 'present') OVER (PARTITION BY source_key, row_pos) AS missing
    FROM cells)
SELECT source_key, column_name, count(*) AS file_rows,
       count(*) FILTER (state = 'null') AS null_rows, count(*) FILTER (state = 'nan') AS nan_rows,
       count(*) FILTER (state <> 'present' AND missing = 1) AS sole_cause_rows
FROM counted
GROUP BY ALL
