-- uses: requested_bars, merged_prices
-- sets: offered=requested_bars
SELECT * FROM merged_prices
