-- Every indicator of {bars}, with frames of {short}, {long}, {volatility} and {rsi} bars. Closes are in ticks (c)
-- and returns in hundredths (r), and each frame is summed on its own.
WITH whole AS (
    SELECT *, (close * 10000)::HUGEINT AS c, round(daily_return_pct * 100)::HUGEINT AS r FROM {bars}
), lagged AS (
    SELECT *, lag(c, 1) OVER w AS c1, lag(c, 5) OVER w AS c5, lag(c, 20) OVER w AS c20
    FROM whole WINDOW w AS (PARTITION BY ticker ORDER BY date)
), framed AS (
    SELECT *,
        sum(c) OVER w_short AS s_short, count(c) OVER w_short AS n_short,
        sum(c) OVER w_long AS s_long, count(c) OVER w_long AS n_long,
        sum(c) OVER w200 AS s200, count(c) OVER w200 AS n200,
        sum(c) OVER w12 AS s12, count(c) OVER w12 AS n12,
        sum(c) OVER w26 AS s26, count(c) OVER w26 AS n26,
        sum(c) OVER w20 AS s20, count(c) OVER w20 AS n20, sum(c * c) OVER w20 AS q20,
        sum(r) OVER w_volatility AS s_r, count(r) OVER w_volatility AS n_r, sum(r * r) OVER w_volatility AS q_r,
        sum(volume) OVER w20 AS s_volume, count(volume) OVER w20 AS n_volume,
        sum(if(c > c1, c - c1, 0)) OVER w_rsi AS rises,
        sum(if(c < c1, c1 - c, 0)) OVER w_rsi AS falls
    FROM lagged
    WINDOW w_short AS (PARTITION BY ticker ORDER BY date ROWS {short} - 1 PRECEDING),
        w_long AS (PARTITION BY ticker ORDER BY date ROWS {long} - 1 PRECEDING),
        w_volatility AS (PARTITION BY ticker ORDER BY date ROWS {volatility} - 1 PRECEDING),
        w_rsi AS (PARTITION BY ticker ORDER BY date ROWS {rsi} - 1 PRECEDING),
        w12 AS (PARTITION BY ticker ORDER BY date ROWS 11 PRECEDING),
        w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
        w26 AS (PARTITION BY ticker ORDER BY date ROWS 25 PRECEDING),
        w200 AS (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING)
), banded AS (
    SELECT *, c * n_short - s_short AS gap,
        4 * n_short * n_short * (n20 * q20 - s20 * s20) AS reach_squared, nullif(n20 * (n20 - 1), 0) AS pairs
    FROM framed
)
SELECT ticker, date, close, adj_close, volume, daily_return_pct,
    round(s_short / (100 * n_short)) / 100 + 0 AS sma_20,
    round(s_long / (100 * n_long)) / 100 + 0 AS sma_50,
    round(s200 / (100 * n200)) / 100 + 0 AS sma_200,
    round(s12 / (100 * n12)) / 100 + 0 AS ema_12,
    round(s26 / (100 * n26)) / 100 + 0 AS ema_26,
    round((s12 * n26 - s26 * n12) / (100 * n12 * n26)) / 100 + 0 AS macd,
    round(sqrt((n_r * q_r - s_r * s_r) / nullif(n_r * (n_r - 1), 0))) / 100 AS volatility_30d,
    round((s_short + sqrt(reach_squared / pairs)) / (100 * n_short)) / 100 + 0 AS bollinger_upper,
    round((s_short - sqrt(reach_squared / pairs)) / (100 * n_short)) / 100 + 0 AS bollinger_lower,
    if(falls = 0, 100, round(10000 * rises / nullif(rises + falls, 0)) / 100) AS rsi_14,
    round((c - c1) / 100) / 100 + 0 AS price_change_1d,
    round((c - c5) / 100) / 100 + 0 AS price_change_5d,
    round((c - c20) / 100) / 100 + 0 AS price_change_20d,
    round(10000 * (c - c1) / nullif(c1, 0)) / 100 + 0 AS pct_change_1d,
    round(10000 * (c - c20) / nullif(c20, 0)) / 100 + 0 AS pct_change_20d,
    round(s_volume / nullif(n_volume, 0)) + 0 AS volume_ma_20,
    round(100 * n_volume * volume::HUGEINT / nullif(s_volume, 0)) / 100 + 0 AS volume_ratio,
    ['Bearish', 'Neutral', 'Bullish'][2 + sign(s_short * n_long - s_long * n_short)] AS trend_signal,
    if(gap * gap * pairs > reach_squared, if(gap > 0, 'Overbought', 'Oversold'), 'Normal') AS bollinger_signal,
    if(falls > 0 AND 3 * rises > 7 * falls, 'Overbought', if(7 * rises < 3 * falls, 'Oversold', 'Neutral'))
        AS rsi_signal
FROM banded
