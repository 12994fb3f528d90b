-- uses: latest_date, metrics_at_dates
-- sets: dates=latest_date
SELECT * FROM metrics_at_dates
