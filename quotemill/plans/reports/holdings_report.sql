-- uses: portfolio_leaderboard
SELECT ticker, company_name, '$' || round(current_price, 2) AS current_price,
    printf('%.2f%%', return_1d) AS return_1d, printf('%.2f%%', return_20d) AS return_20d,
    printf('%.2f%%', volatility_30d) AS volatility_30d, printf('%.1f', round(round(rsi_14 * 100) / 10) / 10) AS rsi_14,
    recommendation, performance_grade, place
FROM portfolio_leaderboard
