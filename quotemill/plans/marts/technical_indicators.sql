-- uses: staged_prices, indicator_values
-- sets: bars=staged_prices, short=20, long=50, volatility=30, rsi=14
SELECT * FROM indicator_values WHERE date >= DATE '2022-06-27'
