-- uses: announced_splits
SELECT b.ticker, b.date, close, volume, coalesce(product(ratio), 1) AS split_factor,
    close / split_factor AS restated_close, volume * split_factor AS restated_volume
FROM staged_prices b LEFT JOIN (FROM announced_splits WHERE applies) s ON s.ticker = b.ticker AND ex_date > b.date
GROUP BY b.ticker, b.date, close, volume
