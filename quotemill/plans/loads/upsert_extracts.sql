-- uses: storable_extracts, merged_prices
-- sets: offered=storable_extracts
SELECT * FROM merged_prices
