-- uses: staged_prices
WITH ends AS (
    SELECT ticker, max(date) AS end_date, arg_max(close, date) AS end_close,
        unnest([30, 60, 90, 180, 365]) AS lookback_days
    FROM staged_prices GROUP BY ticker
), starts AS (
    SELECT *, max(end_date) OVER () - lookback_days AS first_day FROM ends
)
SELECT s.ticker, lookback_days, date AS base_date, close AS base_close, end_date, end_close,
    round(10000 * ((end_close - close) * 10000)::BIGINT / nullif(close * 10000, 0)::BIGINT) / 100 + 0 AS return_pct
FROM starts s ASOF LEFT JOIN staged_prices b ON b.ticker = s.ticker AND s.first_day >= b.date
