-- uses: close_returns, active_instruments
WITH recent AS (
    SELECT ticker, industry, date, r FROM close_returns JOIN active_instruments USING (ticker) WHERE age <= 90
)
SELECT a.ticker, b.ticker AS peer, count(*) AS common_days, corr(a.r, b.r) AS correlation
FROM recent a JOIN recent b ON b.industry = a.industry AND b.date = a.date AND b.ticker <> a.ticker
GROUP BY a.ticker, b.ticker HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
