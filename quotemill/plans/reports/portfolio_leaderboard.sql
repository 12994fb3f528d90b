-- uses: portfolio_analytics
SELECT ticker, coalesce(company_name, 'Unknown') AS company_name, coalesce(sector, 'Unknown') AS sector, analysis_date,
    coalesce(COLUMNS('^(current_.*|volatility_30d)$'), 0::TINYINT),
    coalesce(rsi_14, 50) AS rsi_14, trend_signal,
    coalesce(COLUMNS('^(return|avg|sharpe|max|win|sector|excess)_'), 0),
    performance_grade, risk_category, recommendation,
    rank() OVER (ORDER BY p.return_20d DESC NULLS LAST, ticker) AS place,
    rank() OVER (ORDER BY p.return_20d DESC NULLS FIRST, ticker) AS mart_place
FROM portfolio_analytics p
