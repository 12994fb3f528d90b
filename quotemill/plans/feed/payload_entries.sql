-- Every entry of every response's series, with null for each field that cannot be read.
WITH series AS (
    SELECT DISTINCT payload_id, json_extract(try_cast(body AS JSON), '$."Time Series (Daily)"') AS entries
    FROM quote_payloads
), texts AS (
    SELECT payload_id, unnest(json_keys(entries)) AS day, unnest(json_extract(entries, '$.*')) AS bar
    FROM series WHERE json_type(entries) = 'OBJECT'
)
SELECT payload_id, if(regexp_full_match(day, '\d\d\d\d-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS date,
    try_cast(bar ->> '$."1. open"' AS DECIMAL(12, 4)) AS open,
    try_cast(bar ->> '$."2. high"' AS DECIMAL(12, 4)) AS high,
    try_cast(bar ->> '$."3. low"' AS DECIMAL(12, 4)) AS low,
    try_cast(bar ->> '$."4. close"' AS DECIMAL(12, 4)) AS close,
    try_cast(regexp_extract(bar ->> '$."5. volume"', '^\s*[+-]?\d+\s*$') AS BIGINT) AS volume
FROM texts
