-- uses: parse_payloads
SELECT * FROM (
    SELECT ticker, date, open, high, low, close, adj_close, volume, 'extract' AS origin FROM price_extracts
    UNION ALL
    SELECT ticker, date, open, high, low, close, adj_close, volume, 'payload' FROM parse_payloads
) WHERE date BETWEEN DATE '2024-05-28' AND DATE '2024-06-27'
