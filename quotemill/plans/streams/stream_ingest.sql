-- uses: own_week_bars, merged_prices
-- sets: offered=own_week_bars
SELECT * FROM merged_prices
