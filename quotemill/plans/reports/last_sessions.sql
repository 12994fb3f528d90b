-- uses: daily_performance
SELECT *, rank() OVER (PARTITION BY ticker ORDER BY date DESC) AS place FROM daily_performance QUALIFY place <= 90
