-- uses: storable_extracts
SELECT DISTINCT ON (ticker, date) * FROM storable_extracts ANTI JOIN raw_stock_prices USING (ticker, date)
ORDER BY fetched_at, delivery_id
