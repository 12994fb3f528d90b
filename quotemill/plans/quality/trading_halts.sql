-- uses: staged_prices
WITH marked AS (
    SELECT *, close IS DISTINCT FROM lag(close) OVER w OR coalesce(high > low, false) AS traded,
        lead(date) OVER w AS next_date
    FROM staged_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), anchored AS (
    SELECT *, max(date) FILTER (traded) OVER (PARTITION BY ticker ORDER BY date) AS last_traded FROM marked
)
SELECT ticker, close, min(date) AS first_date, max(date) AS last_date, count(*) AS frozen_bars,
    last(next_date ORDER BY date) AS resumed_on, count(*) FILTER (volume > 0) AS traded_bars,
    if(traded_bars > 0, 'stale_quotes', 'halt') AS kind
FROM anchored WHERE NOT traded GROUP BY ticker, last_traded, close HAVING count(*) >= 3
