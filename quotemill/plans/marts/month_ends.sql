-- uses: daily_performance
SELECT max(date) AS analysis_date FROM daily_performance WHERE isodow(date) <= 5 GROUP BY date_trunc('month', date)
