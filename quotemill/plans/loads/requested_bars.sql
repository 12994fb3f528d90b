-- uses: parse_payloads
SELECT *, payload_id AS delivery_id FROM parse_payloads
WHERE date BETWEEN DATE '2024-05-28' AND DATE '2024-06-27'
    AND ticker IN (SELECT ticker FROM ticker_requests WHERE request_type = 'add' AND length(ticker) <= 10)
