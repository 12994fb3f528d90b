-- uses: newest_extracts
SELECT *, NULL::DOUBLE AS daily_return_pct FROM newest_extracts
WHERE close IS NOT NULL
    AND coalesce(high >= greatest(open, low, close), true)
    AND coalesce(low <= least(open, high, close), true)
