-- uses: schema_violations
SELECT DISTINCT extract_id AS delivery_id, fetched_at, ticker, date,
    try_cast(COLUMNS('^(open|high|low|close|adj_close)$')::VARCHAR AS DECIMAL(12, 4)), volume
FROM price_extracts ANTI JOIN schema_violations USING (extract_id)
