-- uses: newest_extracts
SELECT DISTINCT ON (ticker) ticker, company_name, date, close, volume, adj_close, fetched_at
FROM newest_extracts JOIN stock_metadata USING (ticker) ORDER BY date DESC
