-- uses: staged_prices
WITH grid AS (
    SELECT *, unnest([30, 50, 100, 200]) AS long_window
    FROM (SELECT ticker, date, close, unnest([5, 10, 20]) AS short_window FROM staged_prices WHERE close > 0)
), marked AS (
    SELECT *, sum(close) OVER s * count(*) OVER l > sum(close) OVER l * count(*) OVER s AS held
    FROM grid
    WINDOW s AS (PARTITION BY ticker, short_window, long_window ORDER BY date ROWS short_window - 1 PRECEDING),
        l AS (PARTITION BY ticker, short_window, long_window ORDER BY date ROWS long_window - 1 PRECEDING)
), stepped AS (
    SELECT *, lag(held, 1, false) OVER w AS was_held, lead(close) OVER w / close AS ratio
    FROM marked WINDOW w AS (PARTITION BY ticker, short_window, long_window ORDER BY date)
)
SELECT ticker, short_window, long_window, count(*) FILTER (held) AS bars_held,
    count(*) FILTER (held AND NOT was_held) AS entries, coalesce(product(ratio) FILTER (held), 1) AS growth,
    arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM stepped GROUP BY ALL
