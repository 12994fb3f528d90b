WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY job_name, execution_date ORDER BY created_at NULLS FIRST, id) AS n
    FROM run_logs
)
SELECT job_name, execution_date,
    count(*) FILTER (status = 'RUNNING') AS attempts,
    count(*) FILTER (status = 'FAILED') AS failures,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    last(status ORDER BY n) AS final_status,
    last(records_processed::BIGINT ORDER BY n) FILTER (status = 'SUCCESS') AS records_processed,
    last(error_message ORDER BY n) FILTER (status = 'FAILED') AS last_error
FROM ordered GROUP BY job_name, execution_date
