-- uses: newest_extracts
WITH compared AS (
    SELECT ticker, date, id IS NULL AS missing,
        id IS NOT NULL AND (e.open, e.high, e.low, e.close, e.adj_close, e.volume)
            IS NOT DISTINCT FROM (r.open, r.high, r.low, r.close, r.adj_close, r.volume) AS same
    FROM newest_extracts e LEFT JOIN raw_stock_prices r USING (ticker, date)
)
SELECT ticker, count(*) FILTER (same) AS equal_bars, count(*) FILTER (NOT same AND NOT missing) AS different_bars,
    count(*) FILTER (missing) AS missing_bars,
    min(date) FILTER (NOT same) AS first_mismatch, max(date) FILTER (NOT same) AS last_mismatch
FROM compared GROUP BY ticker
