-- uses: metrics_at_dates, sector_means
SELECT m.*, s.* EXCLUDE (sector, analysis_date, stocks_in_sector),
    round(100 * (return_1d - sector_return_1d)) / 100 + 0 AS excess_return_1d,
    round(100 * (return_20d - sector_return_20d)) / 100 + 0 AS excess_return_20d,
    CASE
        WHEN return_20d > 10 AND sharpe_ratio > 1 THEN 'A'
        WHEN return_20d > 5 AND sharpe_ratio > 0.5 THEN 'B'
        WHEN return_20d > 0 THEN 'C'
        WHEN return_20d > -5 THEN 'D'
        ELSE 'F'
    END AS performance_grade,
    CASE WHEN volatility_30d < 15 THEN 'Low Risk' WHEN volatility_30d <= 30 THEN 'Medium Risk' ELSE 'High Risk' END
        AS risk_category,
    CASE
        WHEN trend_signal = 'Bullish' AND rsi_14 BETWEEN 40 AND 60 AND sharpe_ratio > 0.5 THEN 'Strong Buy'
        WHEN trend_signal = 'Bullish' AND return_20d > 0 THEN 'Buy'
        WHEN trend_signal = 'Bearish' AND rsi_14 > 70 THEN 'Sell'
        WHEN trend_signal = 'Bearish' AND return_20d < -5 THEN 'Strong Sell'
        ELSE 'Hold'
    END AS recommendation
FROM metrics_at_dates m LEFT JOIN sector_means s ON s.sector = m.sector AND s.analysis_date = m.analysis_date
