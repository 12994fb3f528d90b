-- uses: staged_prices
SELECT id, ticker, date, open, high, low, close, volume,
    if(close IS NULL, 'null_close', if(high < low, 'high_below_low',
        if(close NOT BETWEEN low AND high, 'close_outside_range', 'open_outside_range'))) AS reason
FROM raw_stock_prices ANTI JOIN staged_prices USING (ticker, date)
