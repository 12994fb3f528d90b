SELECT DISTINCT date, false AS assumed FROM market_indices WHERE date < DATE '2024-06-27'
UNION ALL
SELECT day::DATE, true FROM range(DATE '1970-01-01', DATE '2024-06-27', INTERVAL 1 DAY) days(day)
WHERE isodow(day) <= 5 AND day > ALL (SELECT date FROM market_indices)
