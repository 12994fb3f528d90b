-- The price table after the newest of the rows in {offered} has replaced or added each of their bars.
WITH newest AS (
    SELECT DISTINCT ON (ticker, date) * FROM {offered} ORDER BY fetched_at DESC, delivery_id DESC
)
SELECT ticker, date, open, high, low, close, adj_close, volume, created_at, id AS kept_id, 'kept' AS outcome
FROM raw_stock_prices ANTI JOIN newest USING (ticker, date)
UNION ALL
SELECT ticker, date, n.open, n.high, n.low, n.close, n.adj_close, n.volume,
    if(id IS NULL, TIMESTAMP '2024-06-28', created_at), id, if(id IS NULL, 'inserted', 'updated')
FROM newest n LEFT JOIN raw_stock_prices USING (ticker, date)
