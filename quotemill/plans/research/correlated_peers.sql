-- uses: industry_pairs
SELECT ticker, peer, rank() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS place,
    common_days, correlation
FROM industry_pairs QUALIFY place <= 5
