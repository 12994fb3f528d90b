-- uses: staged_prices
WITH steps AS (
    SELECT ticker, index_name,
        (close * 10000)::BIGINT / lag((close * 10000)::BIGINT) OVER w - 1 AS y,
        (close_price * 10000)::BIGINT / lag((close_price * 10000)::BIGINT) OVER w - 1 AS x
    FROM staged_prices JOIN market_indices USING (date) WHERE close > 0 AND close_price > 0
    WINDOW w AS (PARTITION BY ticker, index_name ORDER BY date)
)
SELECT ticker, index_name, count(x) AS observations,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS beta,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS alpha,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM steps GROUP BY ticker, index_name HAVING count(x) >= 20
