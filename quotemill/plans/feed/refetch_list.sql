-- uses: classify_payloads, active_instruments
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) - 1 AS later_ones
    FROM classify_payloads
), histories AS (
    SELECT ticker, arg_min(status, later_ones) AS last_status, max(fetched_at) FILTER (status = 'ok') AS last_ok_at,
        coalesce(min(later_ones) FILTER (status = 'ok'), count(*)) AS failures
    FROM aged GROUP BY ticker
)
SELECT m.ticker, last_status, last_ok_at, coalesce(failures, 0) AS failures_since,
    (SELECT max(date) FROM raw_stock_prices r WHERE r.ticker = m.ticker) AS last_stored_date
FROM active_instruments m LEFT JOIN histories USING (ticker)
WHERE m.ticker NOT IN (
    SELECT ticker FROM classify_payloads WHERE status = 'ok' AND fetched_at::DATE = DATE '2024-06-27'
)
