-- uses: portfolio_analytics
SELECT risk_category, count(*) AS ticker_count, rank() OVER (ORDER BY count(*) DESC, risk_category) AS place
FROM portfolio_analytics GROUP BY risk_category
