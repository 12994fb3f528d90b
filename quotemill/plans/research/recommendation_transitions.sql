-- uses: portfolio_history
WITH pairs AS (
    SELECT a.recommendation AS from_recommendation, b.recommendation AS to_recommendation,
        if(a.current_price > 0 AND b.current_price > 0, 100 * (b.current_price / a.current_price - 1), NULL) AS earned
    FROM portfolio_history a
    JOIN portfolio_history b ON b.ticker = a.ticker AND date_diff('month', a.analysis_date, b.analysis_date) = 1
)
SELECT from_recommendation, to_recommendation, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_recommendation) AS from_share,
    count(earned) AS priced_pairs, avg(earned) AS mean_return_pct
FROM pairs GROUP BY from_recommendation, to_recommendation
