-- uses: run_outcomes, due_sessions
WITH loaders AS (
    SELECT job_name, min(date) AS first_day
    FROM run_outcomes JOIN due_sessions ON date = execution_date GROUP BY job_name
)
SELECT l.job_name, count(*) AS due_days, count(*) FILTER (successes > 0) AS loaded_days,
    count(*) FILTER (successes = 0) AS failed_days, count(*) FILTER (successes IS NULL) AS skipped_days,
    sum(if(attempts > 1, attempts - 1, 0))::BIGINT AS retries, max(date) FILTER (successes > 0) AS last_loaded,
    EXISTS (FROM due_sessions WHERE assumed) AS calendar_stale
FROM loaders l
JOIN due_sessions ON date >= first_day
LEFT JOIN run_outcomes o ON o.job_name = l.job_name AND execution_date = date
GROUP BY l.job_name
