SELECT ticker, company_name, date, close, volume, adj_close
FROM raw_stock_prices JOIN stock_metadata USING (ticker)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
