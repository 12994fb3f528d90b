WITH keys AS (
    SELECT 'raw_stock_prices' AS table_name, ticker AS series_name, date, count(*) AS row_count,
        count(DISTINCT (open, high, low, close, adj_close, volume)) > 1 AS conflicting
    FROM raw_stock_prices GROUP BY ticker, date
    UNION ALL
    SELECT 'market_indices', index_name, date, count(*), count(DISTINCT (close_price, volume)) > 1
    FROM market_indices GROUP BY index_name, date
)
SELECT table_name, series_name, date, row_count, row_count - 1 AS surplus_rows, conflicting
FROM keys WHERE row_count > 1
UNION ALL
SELECT table_name, NULL, NULL, coalesce(sum(row_count), 0)::BIGINT, coalesce(sum(row_count - 1), 0)::BIGINT,
    coalesce(bool_or(conflicting), false)
FROM (VALUES ('raw_stock_prices'), ('market_indices')) checked(table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
