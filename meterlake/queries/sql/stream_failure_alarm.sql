SELECT time_bucket(INTERVAL 5 MINUTE, ended_at) AS period_start,
       count(DISTINCT run_id) AS failed_runs, min(ended_at) AS first_failed_at
FROM run_log
WHERE outcome = 'failed' AND ended_at IS NOT NULL
GROUP BY 1
