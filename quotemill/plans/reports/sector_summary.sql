-- uses: portfolio_leaderboard
SELECT sector, avg(return_20d) AS avg_return_20d, avg(volatility_30d) AS avg_volatility_30d, count(*) AS stock_count
FROM portfolio_leaderboard GROUP BY sector
