SELECT fetched_at::DATE AS fetch_date, count(*) AS record_count, count(DISTINCT ticker) AS ticker_count,
    count(*) - count(close) AS null_close_count, count(*) FILTER (volume = 0) AS zero_volume_count,
    null_close_count = 0 AS passed
FROM (SELECT DISTINCT * FROM price_extracts) GROUP BY fetch_date
