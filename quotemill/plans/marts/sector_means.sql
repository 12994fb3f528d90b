-- uses: metrics_at_dates
SELECT sector, analysis_date, count(*) AS stocks_in_sector,
    round(sum(round(return_1d * 100)) / nullif(count(return_1d), 0)) / 100 + 0 AS sector_return_1d,
    round(sum(round(return_20d * 100)) / nullif(count(return_20d), 0)) / 100 + 0 AS sector_return_20d,
    round(sum(round(volatility_30d * 100)) / nullif(count(volatility_30d), 0)) / 100 AS sector_volatility,
    round(sum(round(sharpe_ratio * 100)) / nullif(count(sharpe_ratio), 0)) / 100 + 0 AS sector_sharpe_ratio
FROM metrics_at_dates GROUP BY ALL
