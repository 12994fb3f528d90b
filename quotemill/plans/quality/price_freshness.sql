-- uses: staged_prices, active_instruments, due_sessions
WITH latest AS (
    SELECT ticker, max(date) AS last_date FROM active_instruments LEFT JOIN staged_prices USING (ticker) GROUP BY ticker
)
SELECT ticker, last_date, if(last_date IS NULL, NULL, count(date)) AS sessions_behind,
    CASE WHEN sessions_behind = 0 THEN 'none' WHEN min(date) >= DATE '2024-06-20' THEN 'daily_load' ELSE 'backfill' END
        AS remedy,
    EXISTS (FROM due_sessions WHERE assumed) AS calendar_stale
FROM latest LEFT JOIN due_sessions ON date > last_date GROUP BY ticker, last_date
