-- uses: active_instruments
SELECT DISTINCT ticker, company_name, coalesce(ticker || ' - ' || company_name, ticker) AS label FROM active_instruments
