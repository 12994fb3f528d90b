SELECT ticker, coalesce(known AND named, false) AS deleted, known IS NOT NULL AND NOT deleted AS has_metadata,
    coalesce(bars, 0) AS bars_before, if(deleted, 0, bars_before) AS bars_after
FROM (SELECT ticker, true AS known FROM stock_metadata)
FULL JOIN (SELECT ticker, count(*) AS bars FROM raw_stock_prices GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT DISTINCT ticker, true AS named FROM ticker_requests WHERE request_type = 'delete') USING (ticker)
