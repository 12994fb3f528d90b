-- uses: daily_performance
SELECT max(date) AS analysis_date FROM daily_performance
