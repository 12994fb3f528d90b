-- uses: technical_indicators, active_instruments
SELECT ticker, date,
    coalesce(COLUMNS(* EXCLUDE (ticker, date, trend_signal, bollinger_signal, rsi_signal)), 0::TINYINT),
    trend_signal, bollinger_signal, rsi_signal,
    if(coalesce(daily_return_pct, 0) >= 0, 'up', 'down') AS volume_direction,
    rank() OVER (PARTITION BY ticker ORDER BY date DESC) AS place
FROM technical_indicators WHERE date >= DATE '2024-03-29' AND ticker IN (SELECT ticker FROM active_instruments)
