-- uses: portfolio_leaderboard
SELECT count(*) AS ticker_count, avg(return_20d) AS avg_return_20d, avg(volatility_30d) AS avg_volatility_30d,
    count(*) FILTER (recommendation = 'Strong Buy') AS strong_buys,
    arg_min(ticker, place) AS top_ticker, arg_min(return_20d, place) AS top_return_20d
FROM portfolio_leaderboard
