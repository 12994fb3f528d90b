-- Each ticker's figures over the 90 days up to each of {dates}.
WITH periods AS (
    SELECT ticker, company_name, sector, analysis_date,
        avg(volume) AS mean_volume,
        avg(daily_return_pct) AS mean_return,
        if(count(DISTINCT daily_return_pct) > 1, stddev_samp(daily_return_pct), NULL) AS deviation,
        min(pct_change_20d) AS worst,
        round(10000 * count(*) FILTER (daily_return_pct > 0) / count(*)) / 100 AS wins
    FROM daily_performance JOIN {dates} ON date BETWEEN analysis_date - 90 AND analysis_date
    GROUP BY ALL
)
SELECT p.ticker, p.company_name, p.sector, analysis_date,
    today.price AS current_price, today.volume AS current_volume, today.volatility_30d, today.rsi_14,
    today.trend_signal,
    today.pct_change_1d AS return_1d, today.pct_change_20d AS return_20d, today.ytd_return_pct AS return_ytd,
    round(10000 * ((today.price - base.price) * 10000)::BIGINT / nullif(base.price * 10000, 0)::BIGINT) / 100 + 0
        AS return_90d,
    mean_volume AS avg_volume_30d,
    round(100 * (252 * mean_return - 2) / (sqrt(252) * deviation)) / 100 + 0 AS sharpe_ratio,
    worst AS max_drawdown_20d, wins AS win_rate_pct
FROM periods p
LEFT JOIN daily_performance today ON today.ticker = p.ticker AND today.date = analysis_date
LEFT JOIN daily_performance base ON base.ticker = p.ticker AND base.date = analysis_date - 90
