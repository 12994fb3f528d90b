-- uses: close_returns
SELECT ticker, observations, tail[-1] AS var_95, list_avg(tail) AS shortfall_95
FROM (
    SELECT ticker, count(*) AS observations, list(r ORDER BY r)[:(count(*) + 19) // 20] AS tail
    FROM close_returns WHERE age <= 365 GROUP BY ticker HAVING count(*) >= 20
)
