-- uses: portfolio_leaderboard
SELECT ticker, company_name, sector, volatility_30d, return_20d, current_volume,
    median(round(volatility_30d * 100)) OVER () / 100 AS median_volatility,
    volatility_30d > median_volatility AS high_volatility, return_20d > 0 AS positive_return
FROM portfolio_leaderboard
