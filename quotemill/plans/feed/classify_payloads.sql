-- uses: payload_entries
WITH counted AS (
    SELECT payload_id, count(*) AS entries,
        count(*) FILTER (date IS NULL OR open + high + low + close + volume IS NULL) AS bad
    FROM payload_entries GROUP BY payload_id
), documents AS (
    SELECT DISTINCT payload_id, ticker, fetched_at, try_cast(body AS JSON) AS document FROM quote_payloads
)
SELECT payload_id, ticker, fetched_at,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
        WHEN list_contains(json_keys(document), 'Error Message') THEN 'error_message'
        WHEN list_contains(json_keys(document), 'Note') THEN 'note'
        WHEN list_contains(json_keys(document), 'Information') THEN 'information'
        WHEN json_type(document, '$."Time Series (Daily)"') IS DISTINCT FROM 'OBJECT' THEN 'missing_series'
        WHEN entries IS NULL THEN 'empty_series'
        WHEN bad > 0 THEN 'malformed_bar'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', entries, 0) AS bar_count
FROM documents LEFT JOIN counted USING (payload_id)
