SELECT ticker, date, count(*) AS row_count, count(DISTINCT extract_id) AS delivery_count,
    count(DISTINCT batch_id) AS batch_count, count(DISTINCT (open, high, low, close, adj_close, volume)) AS value_count
FROM price_extracts WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1
