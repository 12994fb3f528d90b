-- uses: storable_extracts
WITH judged AS (
    SELECT DISTINCT extract_id, batch_id, extract_id NOT IN (SELECT delivery_id FROM storable_extracts) AS invalid,
        ticker NOT IN (SELECT ticker FROM stock_metadata) AS orphaned
    FROM price_extracts
), batches AS (
    SELECT batch_id, if(bool_or(invalid OR orphaned), 'FAILED', 'SUCCESS') AS status, count(*) AS delivered_rows,
        count(*) FILTER (invalid) AS invalid_rows, count(*) FILTER (orphaned AND NOT invalid) AS unknown_rows
    FROM judged GROUP BY batch_id
), winners AS (
    SELECT j.batch_id, ticker, date, close FROM storable_extracts JOIN judged j ON extract_id = delivery_id
    WHERE j.batch_id IN (SELECT batch_id FROM batches WHERE status = 'SUCCESS')
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, extract_id DESC) = 1
)
SELECT b.*, count(w.ticker) - count(r.id) AS inserted_bars, count(r.id) AS updated_bars, sum(w.close) AS close_sum
FROM batches b LEFT JOIN winners w USING (batch_id) LEFT JOIN raw_stock_prices r USING (ticker, date) GROUP BY ALL
