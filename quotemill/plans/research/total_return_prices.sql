-- uses: split_adjusted_prices
WITH priced AS (
    SELECT *, lag(date) OVER w AS previous_date, lag(restated_close) OVER w AS previous
    FROM split_adjusted_prices WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
), paid AS (
    SELECT p.ticker, date, restated_close, coalesce(sum(cash_amount), 0) / split_factor AS dividend,
        (restated_close + dividend) / previous AS growth
    FROM priced p LEFT JOIN (FROM standing_notices WHERE action_type = 'dividend' AND cash_amount > 0) n
        ON n.ticker = p.ticker AND ex_date > previous_date AND ex_date <= date
    GROUP BY p.ticker, date, restated_close, split_factor, previous
)
SELECT ticker, date, dividend, growth - 1 AS total_return,
    first(restated_close) OVER back
        / coalesce(product(growth) OVER (back ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adj_close,
    sum(dividend) OVER (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING) / restated_close
        AS trailing_yield
FROM paid WINDOW back AS (PARTITION BY ticker ORDER BY date DESC)
