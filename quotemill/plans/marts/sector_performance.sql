-- uses: latest_date, sector_means
-- sets: dates=latest_date
SELECT * FROM sector_means
