-- uses: staged_prices
SELECT ticker, date,
    (close * 10000)::BIGINT / lag((close * 10000)::BIGINT) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r,
    (SELECT max(date) FROM staged_prices) - date AS age
FROM staged_prices WHERE close > 0 QUALIFY r IS NOT NULL
