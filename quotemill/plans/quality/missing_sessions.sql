-- uses: staged_prices
WITH pairs AS (
    SELECT ticker, date AS before, close AS close_before, lead(date) OVER w AS after, lead(close) OVER w AS close_after
    FROM staged_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days, close_before, close_after
FROM pairs JOIN (SELECT DISTINCT date FROM market_indices) ON date > before AND date < after
GROUP BY ticker, before, close_before, close_after
