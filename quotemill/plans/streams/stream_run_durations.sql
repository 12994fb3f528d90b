SELECT DISTINCT ON (s.id) s.id AS start_id, s.job_name, s.execution_date, s.created_at AS start_time,
    coalesce(e.status, 'TIMED_OUT') AS outcome,
    (epoch_us(e.created_at) - epoch_us(s.created_at)) / 1e6 AS duration_seconds
FROM run_logs s
LEFT JOIN run_logs e ON e.job_name = s.job_name AND e.execution_date = s.execution_date
    AND e.status IN ('SUCCESS', 'FAILED') AND e.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 1 HOUR
WHERE s.status = 'RUNNING' AND s.created_at IS NOT NULL
ORDER BY e.created_at, e.id
