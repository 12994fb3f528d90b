-- uses: last_week_bars, merged_prices
-- sets: offered=last_week_bars
SELECT * FROM merged_prices
