-- uses: close_returns, active_instruments
WITH days AS (
    SELECT coalesce(sector, 'Unknown') AS sector, date, count(*) AS member_count, avg(r) AS mean_return
    FROM close_returns JOIN active_instruments USING (ticker) GROUP BY 1, 2
)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level FROM days
