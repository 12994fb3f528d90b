-- uses: classify_payloads, payload_entries
SELECT payload_id, fetched_at, ticker, date, open, high, low, close, close AS adj_close, volume
FROM classify_payloads JOIN payload_entries USING (payload_id) WHERE status = 'ok'
