WITH attempts AS (
    SELECT DISTINCT *, list_position(
        ['ingest', 'bronze_to_silver', 'silver_to_gold', 'warehouse_load'], stage_name) AS place
    FROM run_log)
SELECT run_id, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS attempts,
       arg_max(stage_name, place) AS furthest_stage,
       CASE WHEN bool_or(place = 4 AND outcome = 'succeeded') THEN 'succeeded'
            WHEN bool_or(outcome = 'failed') THEN 'failed'
            ELSE 'unfinished' END AS status,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS seconds
FROM attempts
GROUP BY run_id
