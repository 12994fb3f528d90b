-- uses: announced_splits
WITH around AS (
    SELECT ticker, date, close, lag(close) OVER w AS previous, [lag(close, 2) OVER w, lag(close, 3) OVER w] AS earlier,
        [open, close, lead(close) OVER w, lead(close, 2) OVER w] AS later
    FROM staged_prices WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
), tried AS (
    SELECT *, unnest([2, 3, 4, 5, 10, 1, 1, 1, 1, 1]) AS gets, unnest([1, 1, 1, 1, 1, 2, 3, 4, 5, 10]) AS gives
    FROM around ANTI JOIN (FROM announced_splits WHERE applies) USING (ticker, date)
)
SELECT ticker, ex_date AS date,
    CASE WHEN observed_ratio IS NULL THEN 'no_bars' WHEN applies THEN 'applied' ELSE 'not_in_prices' END AS status,
    ratio, observed_ratio
FROM announced_splits
UNION ALL
SELECT ticker, date, 'unexplained', gets / gives, previous::DOUBLE / close::DOUBLE FROM tried
WHERE len([x FOR x IN earlier IF 10 * abs(x - previous) <= previous]) = 2
    AND len([x FOR x IN later IF 10 * abs(gets * x - gives * previous) <= gives * previous]) = 4
