-- uses: technical_indicators, staged_prices
WITH extremes AS (
    SELECT ticker, date, close > max(close) OVER w AS new_high, close < min(close) OVER w AS new_low
    FROM staged_prices
    WINDOW w
        AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), days AS (
    SELECT date, count(*) AS ticker_count,
        count(*) FILTER (pct_change_1d > 0) AS advancers, count(*) FILTER (pct_change_1d < 0) AS decliners,
        count(*) FILTER (close > sma_200::DECIMAL(18, 2)) AS above_sma_200,
        count(*) FILTER (trend_signal = 'Bullish') AS bullish,
        count(*) FILTER (rsi_signal = 'Overbought') AS overbought,
        count(*) FILTER (rsi_signal = 'Oversold') AS oversold,
        count(*) FILTER (new_high) AS new_highs, count(*) FILTER (new_low) AS new_lows
    FROM technical_indicators JOIN extremes USING (ticker, date) GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM days
