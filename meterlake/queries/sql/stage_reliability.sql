WITH attempts AS (
    SELECT *, bool_or(outcome = 'retried') OVER (PARTITION BY run_id, stage_name) AS was_retried
    FROM (SELECT DISTINCT * FROM run_log))
SELECT stage_name, count(DISTINCT run_id) AS runs, count(*) AS attempts,
       count(*) FILTER (outcome = 'succeeded') AS succeeded,
       count(*) FILTER (outcome = 'retried') AS retried,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (coalesce(outcome, '') NOT IN ('succeeded', 'retried', 'failed'))
           AS unsettled,
       count(DISTINCT run_id) FILTER (was_retried AND outcome = 'succeeded') AS recovered_runs,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (outcome = 'succeeded')
           AS avg_seconds
FROM attempts
GROUP BY stage_name
