SELECT DATE '2024-06-27' AS run_date, count(*) AS record_count, count(DISTINCT ticker) AS ticker_count,
    count(*) - count(close) AS null_close_count, count(*) FILTER (volume = 0) AS zero_volume_count,
    record_count > 0 AND null_close_count = 0 AS passed,
    if(passed, NULL, if(record_count = 0, 'no_data', 'null_close')) AS reason
FROM raw_stock_prices WHERE date >= DATE '2024-06-20'
