-- uses: industry_pairs, active_instruments
WITH RECURSIVE reachable (ticker, other) AS (
    SELECT ticker, ticker FROM active_instruments
    UNION
    SELECT r.ticker, p.peer
    FROM reachable r JOIN industry_pairs p ON p.ticker = r.other WHERE round(correlation, 9) >= 0.8
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
