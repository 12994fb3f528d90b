-- uses: latest_date, rated_metrics
-- sets: dates=latest_date
SELECT * FROM rated_metrics
