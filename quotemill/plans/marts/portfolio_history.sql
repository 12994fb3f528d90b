-- uses: month_ends, rated_metrics
-- sets: dates=month_ends
SELECT * FROM rated_metrics
