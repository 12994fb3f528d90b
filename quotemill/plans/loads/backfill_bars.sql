-- uses: parse_payloads, active_instruments
SELECT *, payload_id AS delivery_id FROM parse_payloads
WHERE date BETWEEN DATE '2024-01-29' AND DATE '2024-06-27'
    AND if(EXISTS (FROM active_instruments), ticker IN (SELECT ticker FROM active_instruments), ticker = 'ZOVQIX')
