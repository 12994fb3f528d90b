-- uses: parse_payloads, active_instruments
SELECT *, payload_id AS delivery_id FROM parse_payloads SEMI JOIN active_instruments USING (ticker)
WHERE date BETWEEN DATE '2024-06-20' AND DATE '2024-06-27'
