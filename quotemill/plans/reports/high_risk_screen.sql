-- uses: portfolio_leaderboard
SELECT rank() OVER (ORDER BY volatility_30d DESC, ticker) AS place,
    ticker, company_name, volatility_30d, return_20d, sharpe_ratio, max_drawdown_20d, risk_category,
    quantile_cont(round(volatility_30d * 100), 0.75) OVER () / 100 AS cutoff
FROM portfolio_leaderboard QUALIFY volatility_30d > cutoff
