-- uses: backfill_bars, merged_prices
-- sets: offered=backfill_bars
SELECT * FROM merged_prices
