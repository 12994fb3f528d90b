-- uses: staged_prices
WITH moves AS (
    SELECT ticker, date, close, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS move
    FROM staged_prices
), means AS (
    SELECT *, avg(greatest(move, 0)) OVER w AS avg_gain, avg(greatest(-move, 0)) OVER w AS avg_loss
    FROM moves WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
    greatest(move, 0)::DOUBLE AS gain, greatest(-move, 0)::DOUBLE AS loss, avg_gain, avg_loss
FROM means WHERE date >= DATE '2022-06-27'
