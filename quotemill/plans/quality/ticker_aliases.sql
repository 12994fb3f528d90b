SELECT r.ticker, m.ticker AS known_ticker,
    count(*) FILTER (r.date NOT IN (SELECT date FROM raw_stock_prices WHERE ticker = m.ticker)) AS recoverable_bars,
    count(*) FILTER (r.date IN (SELECT date FROM raw_stock_prices WHERE ticker = m.ticker)) AS colliding_bars
FROM raw_stock_prices r JOIN stock_metadata m ON m.ticker = upper(trim(r.ticker, ' '))
WHERE r.ticker NOT IN (SELECT ticker FROM stock_metadata) GROUP BY r.ticker, m.ticker
