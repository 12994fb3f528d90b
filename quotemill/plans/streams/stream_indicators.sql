-- uses: clean_extracts, indicator_values
-- sets: bars=clean_extracts, short=20, long=50, volatility=30, rsi=14
SELECT DISTINCT ON (ticker) ticker, date, close, sma_20, sma_50, macd, rsi_14, pct_change_1d, trend_signal, rsi_signal
FROM indicator_values ORDER BY date DESC
