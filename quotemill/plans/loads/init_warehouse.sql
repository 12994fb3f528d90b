WITH accepted AS (
    SELECT DISTINCT ON (ticker) * FROM ticker_requests ANTI JOIN stock_metadata USING (ticker)
    WHERE request_type = 'add' AND length(ticker) <= 10 AND coalesce(length(company_name), 0) <= 255
        AND coalesce(length(sector), 0) <= 100 AND coalesce(length(exchange), 0) <= 50
    ORDER BY requested_at, request_id
)
SELECT *, false AS inserted FROM stock_metadata
UNION ALL BY NAME
SELECT ticker, company_name, sector, exchange, true AS is_active,
    TIMESTAMP '2024-06-28' AS created_at, TIMESTAMP '2024-06-28' AS updated_at, true AS inserted
FROM accepted
