-- uses: portfolio_leaderboard, available_tickers
SELECT ticker, label, current_price, return_1d, return_20d, rsi_14, recommendation
FROM portfolio_leaderboard JOIN available_tickers USING (ticker)
