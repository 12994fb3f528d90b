-- uses: staged_prices
SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, first(open ORDER BY date) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
    try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM staged_prices) GROUP BY 1, 2, 3
