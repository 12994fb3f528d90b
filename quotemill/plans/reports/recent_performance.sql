-- uses: daily_performance
SELECT *, rank() OVER (ORDER BY date DESC, daily_gain_rank) AS place
FROM daily_performance WHERE date >= DATE '2024-03-29'
