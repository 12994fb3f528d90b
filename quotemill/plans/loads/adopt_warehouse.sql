WITH instruments AS (
    SELECT ticker, coalesce(
        greatest(length(ticker), length(currency)) > 10 OR greatest(length(country), length(exchange)) > 50
        OR greatest(length(sector), length(industry)) > 100 OR length(company_name) > 255, false) AS too_long
    FROM stock_metadata
)
SELECT 'stock_metadata' AS table_name, ticker AS row_key, if(too_long, 'too_long', 'stored') AS outcome FROM instruments
UNION ALL
SELECT 'raw_stock_prices', id, CASE
    WHEN length(ticker) > 10 THEN 'too_long'
    WHEN ticker NOT IN (SELECT ticker FROM instruments WHERE NOT too_long) THEN 'unknown_ticker'
    WHEN row_number() OVER (PARTITION BY ticker, date ORDER BY created_at NULLS LAST, id) > 1 THEN 'duplicate_key'
    ELSE 'stored' END
FROM raw_stock_prices
UNION ALL
SELECT 'market_indices', id, CASE
    WHEN length(index_name) > 50 THEN 'too_long'
    WHEN row_number() OVER (PARTITION BY index_name, date ORDER BY created_at NULLS LAST, id) > 1 THEN 'duplicate_key'
    ELSE 'stored' END
FROM market_indices
UNION ALL
SELECT 'run_logs', id, if(length(job_name) > 100 OR length(status) > 20, 'too_long', 'stored') FROM run_logs
