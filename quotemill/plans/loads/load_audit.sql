-- uses: own_week_bars, active_instruments
SELECT 'stock_data_extraction' AS job_name, day AS execution_date,
    if(EXISTS (FROM active_instruments), 'SUCCESS', 'FAILED') AS status,
    (SELECT count(DISTINCT (ticker, date)) FROM own_week_bars WHERE fetched_at::DATE = day) AS records_processed,
    (SELECT count(*) FROM active_instruments) AS tickers_processed,
    if(EXISTS (FROM active_instruments), NULL, 'no instrument is active, so there is nothing to load') AS error_message
FROM (SELECT DISTINCT fetched_at::DATE AS day FROM quote_payloads)
