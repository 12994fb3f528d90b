-- uses: technical_indicators
WITH marked AS (
    SELECT *, count(*) FILTER (trend_signal <> 'Bullish') OVER w AS run,
        lead(date) OVER w AS next_date, lead(close) OVER w AS next_close
    FROM technical_indicators WINDOW w AS (PARTITION BY ticker ORDER BY date)
), trades AS (
    SELECT ticker, min(date) AS entry_date, first(close ORDER BY date) AS entry_price,
        last(next_date ORDER BY date) AS exit_date, last(next_close ORDER BY date) AS exit_price, count(*) AS bars_held
    FROM marked WHERE trend_signal = 'Bullish' GROUP BY ticker, run
)
SELECT *,
    round(10000 * ((exit_price - entry_price) * 10000)::BIGINT / nullif(entry_price * 10000, 0)::BIGINT) / 100 + 0
        AS return_pct
FROM trades
