-- uses: storable_extracts
WITH compared AS (
    SELECT *, (open, high, low, close, adj_close, volume)
        IS DISTINCT FROM lag((open, high, low, close, adj_close, volume)) OVER w AS differs
    FROM storable_extracts WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, delivery_id)
), versioned AS (
    SELECT *,
        count(*) FILTER (differs) OVER (PARTITION BY ticker, date ORDER BY fetched_at, delivery_id) AS version_number
    FROM compared
)
SELECT ticker, date, version_number, open, high, low, close, adj_close, volume, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY ticker, date ORDER BY version_number) AS valid_to, count(*) AS deliveries
FROM versioned GROUP BY ticker, date, version_number, open, high, low, close, adj_close, volume
