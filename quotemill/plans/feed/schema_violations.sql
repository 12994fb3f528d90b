SELECT extract_id, batch_id, 'ticker' AS column_name, if(ticker IS NULL, 'not_null', 'too_long') AS violation
FROM price_extracts WHERE ticker IS NULL OR length(ticker) > 10
UNION
SELECT extract_id, batch_id, 'date', 'not_null' FROM price_extracts WHERE date IS NULL
UNION
SELECT extract_id, batch_id, column_name, if(isfinite(price), 'out_of_range', 'not_finite')
FROM price_extracts UNPIVOT (price FOR column_name IN (open, high, low, close, adj_close))
WHERE try_cast(price::VARCHAR AS DECIMAL(12, 4)) IS NULL
