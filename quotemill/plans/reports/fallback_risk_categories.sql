-- uses: period_metrics
SELECT ticker, volatility_30d,
    if(volatility_30d < 15, 'Low Risk', if(volatility_30d < 30 OR volatility_30d IS NULL, 'Medium Risk', 'High Risk'))
        AS risk_category
FROM period_metrics
