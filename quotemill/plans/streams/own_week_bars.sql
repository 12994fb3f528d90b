-- uses: parse_payloads, active_instruments
SELECT *, payload_id AS delivery_id FROM parse_payloads SEMI JOIN active_instruments USING (ticker)
WHERE date BETWEEN fetched_at::DATE - 7 AND fetched_at::DATE
