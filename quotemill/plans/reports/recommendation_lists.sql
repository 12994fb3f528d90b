-- uses: portfolio_leaderboard
SELECT list_name, rank() OVER (PARTITION BY list_name ORDER BY listed.place) AS place,
    ticker, company_name, return_20d, rsi_14, performance_grade
FROM (SELECT *, replace(recommendation, 'Strong Sell', 'Sell') AS list_name FROM portfolio_leaderboard) listed
WHERE list_name <> 'Hold'
