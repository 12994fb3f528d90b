-- uses: staged_prices, active_instruments
SELECT 'not_null' AS check_name, 'close' AS column_name, ticker, date, close, volume
FROM raw_stock_prices WHERE close IS NULL
UNION ALL
SELECT 'relationships', 'ticker', ticker, date, close, volume
FROM staged_prices ANTI JOIN active_instruments USING (ticker)
UNION ALL
SELECT 'accepted_range', 'close', ticker, date, close, volume FROM staged_prices WHERE close <= 0
UNION ALL
SELECT 'accepted_range', 'volume', ticker, date, close, volume FROM staged_prices WHERE volume < 0
