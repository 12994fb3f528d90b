-- uses: first_missing_extracts, merged_prices
-- sets: offered=first_missing_extracts
SELECT * FROM merged_prices
