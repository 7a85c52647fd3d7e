SELECT time_bucket(INTERVAL 5 MINUTE, ended_at) AS period_start,
       period_start + INTERVAL 5 MINUTE AS period_end, count(DISTINCT run_id) AS failed_runs,
       lag(period_end) OVER (ORDER BY period_start) IS DISTINCT FROM period_start AS new_alarm
FROM run_log
WHERE outcome = 'failed' AND ended_at IS NOT NULL
GROUP BY 1
