-- uses: staged_prices, indicator_values
-- sets: bars=staged_prices, short=10, long=40, volatility=15, rsi=7
SELECT * FROM indicator_values WHERE date >= DATE '2022-06-27'
