SELECT ticker, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM price_extracts WHERE ticker IS NOT NULL GROUP BY ticker QUALIFY 100 * approx_rows > total_rows
