-- uses: daily_performance
WITH counted AS (
    SELECT ticker, trading_signal, price::DOUBLE AS price, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM daily_performance
), outcomes AS (
    SELECT a.trading_signal, horizon, 100 * (b.price / a.price - 1) AS earned
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM counted) a
    JOIN counted b ON b.ticker = a.ticker AND b.n = a.n + horizon
    WHERE a.price > 0 AND b.price > 0
)
SELECT trading_signal, horizon, count(*) AS observations, avg(earned) AS mean_return_pct,
    min(earned) AS worst_return_pct, max(earned) AS best_return_pct, avg((earned > 0)::INT) AS up_share
FROM outcomes GROUP BY ALL
