-- Prices are divided as whole numbers of ticks, so a quotient on an exact half stays there and rounds away from zero.
SELECT ticker, date, open, high, low, close, adj_close, volume, created_at,
    false AS has_data_quality_issue,
    round(10000 * ((close - open) * 10000)::BIGINT / nullif(open * 10000, 0)::BIGINT) / 100 + 0 AS daily_return_pct,
    round(10000 * ((high - low) * 10000)::BIGINT / nullif(low * 10000, 0)::BIGINT) / 100 + 0 AS intraday_range_pct,
    (close - open)::DECIMAL(13, 4) AS price_change,
    volume IS NOT DISTINCT FROM 0 AS is_low_volume
FROM raw_stock_prices
WHERE close IS NOT NULL
    AND coalesce(high >= greatest(open, low, close), true)
    AND coalesce(low <= least(open, high, close), true)
