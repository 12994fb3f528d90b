-- uses: portfolio_leaderboard
SELECT n AS place, ticker, company_name, sharpe_ratio, return_20d, volatility_30d
FROM (SELECT *, rank() OVER (ORDER BY sharpe_ratio DESC, place) AS n FROM portfolio_leaderboard) WHERE n <= 15
