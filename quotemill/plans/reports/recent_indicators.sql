-- uses: indicator_history
SELECT ticker, place, date, close, sma_20, sma_50, rsi_14, macd, volatility_30d, trend_signal, rsi_signal
FROM indicator_history WHERE place <= 10
