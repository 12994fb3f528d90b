-- uses: storable_extracts
SELECT DISTINCT ON (ticker, date) * FROM storable_extracts ORDER BY fetched_at DESC, delivery_id DESC
