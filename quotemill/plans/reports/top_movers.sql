-- uses: portfolio_leaderboard
WITH lists AS (
    SELECT 'gainers' AS list_name, rank() OVER (ORDER BY return_20d DESC, place) AS n, * FROM portfolio_leaderboard
    UNION ALL
    SELECT 'losers', rank() OVER (ORDER BY return_20d, place), * FROM portfolio_leaderboard
)
SELECT list_name, n AS place, ticker, company_name, return_20d, current_price, recommendation FROM lists WHERE n <= 10
