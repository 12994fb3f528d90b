-- uses: portfolio_history, total_return_prices
WITH rebalancings AS (
    SELECT DISTINCT analysis_date FROM portfolio_history
), picks AS (
    SELECT unnest(if(recommendation IN ('Buy', 'Strong Buy'), ['buys', 'all'], ['all'])) AS strategy, analysis_date,
        h.ticker, adj_close AS cost
    FROM portfolio_history h JOIN total_return_prices p ON p.ticker = h.ticker AND date = analysis_date
), days AS (
    SELECT unnest(['buys', 'all']) AS strategy, date, held.analysis_date AS held_from, bought.analysis_date AS bought_on
    FROM (SELECT DISTINCT date FROM daily_performance)
    ASOF JOIN rebalancings held ON held.analysis_date <= date
    ASOF LEFT JOIN rebalancings bought ON bought.analysis_date < date
), positions AS (
    SELECT d.*, ticker, cost FROM days d LEFT JOIN picks p ON p.strategy = d.strategy AND analysis_date = bought_on
), grown AS (
    SELECT strategy, p.date, held_from, coalesce(avg(adj_close / cost), 1) AS growth
    FROM positions p ASOF LEFT JOIN total_return_prices t ON t.ticker = p.ticker AND t.date <= p.date GROUP BY ALL
), valued AS (
    SELECT *, 100 * growth * coalesce(product(growth) FILTER (date = held_from)
        OVER (PARTITION BY strategy ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value
    FROM grown
)
SELECT strategy, date, value,
    (SELECT count(*) FROM picks p WHERE p.strategy = v.strategy AND analysis_date = held_from) AS holdings,
    (value / max(value) OVER (PARTITION BY strategy ORDER BY date) - 1) * 100 AS drawdown_pct
FROM valued v
