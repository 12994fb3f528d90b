-- uses: staged_prices
WITH falls AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
        ((close * 10000)::BIGINT / (peak * 10000)::BIGINT - 1) * 100 AS drawdown
    FROM staged_prices WHERE close > 0
), troughs AS (
    SELECT DISTINCT ON (ticker) * FROM falls WHERE drawdown < 0 ORDER BY drawdown, date
)
SELECT ticker, min(f.drawdown) AS max_drawdown_pct,
    max(f.date) FILTER (f.date < t.date AND f.close = t.peak) AS peak_date, min(t.date) AS trough_date,
    min(f.date) FILTER (f.date > t.date AND f.close >= t.peak) AS recovery_date,
    arg_max(f.drawdown, f.date) AS current_drawdown_pct
FROM falls f LEFT JOIN troughs t USING (ticker) GROUP BY ticker
