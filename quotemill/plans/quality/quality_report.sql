-- uses: staged_prices, active_instruments
SELECT *, failures = 0 AS passed FROM (VALUES
    ('raw_stock_prices', 'id', 'not_null', (SELECT count(*) - count(id) FROM raw_stock_prices)),
    ('raw_stock_prices', 'ticker', 'not_null', (SELECT count(*) - count(ticker) FROM raw_stock_prices)),
    ('raw_stock_prices', 'date', 'not_null', (SELECT count(*) - count(date) FROM raw_stock_prices)),
    ('raw_stock_prices', 'close', 'not_null', (SELECT count(*) - count(close) FROM raw_stock_prices)),
    ('stg_stock_prices', 'ticker', 'not_null', (SELECT count(*) - count(ticker) FROM staged_prices)),
    ('stg_stock_prices', 'date', 'not_null', (SELECT count(*) - count(date) FROM staged_prices)),
    ('stg_stock_prices', 'close', 'not_null', (SELECT count(*) - count(close) FROM staged_prices)),
    ('stock_metadata', 'ticker', 'not_null', (SELECT count(*) - count(ticker) FROM stock_metadata)),
    ('stg_stock_metadata', 'ticker', 'not_null', (SELECT count(*) - count(ticker) FROM active_instruments)),
    ('raw_stock_prices', 'id', 'unique',
        (SELECT count(id) FROM (SELECT id FROM raw_stock_prices GROUP BY id HAVING count(*) > 1))),
    ('stock_metadata', 'ticker', 'unique',
        (SELECT count(ticker) FROM (SELECT ticker FROM stock_metadata GROUP BY ticker HAVING count(*) > 1))),
    ('stg_stock_metadata', 'ticker', 'unique',
        (SELECT count(ticker) FROM (SELECT ticker FROM active_instruments GROUP BY ticker HAVING count(*) > 1))),
    ('stg_stock_prices', 'ticker', 'relationships',
        (SELECT count(*) FROM staged_prices ANTI JOIN active_instruments USING (ticker))),
    ('stg_stock_prices', 'close', 'accepted_range', (SELECT count(*) FROM staged_prices WHERE close <= 0)),
    ('stg_stock_prices', 'volume', 'accepted_range', (SELECT count(*) FROM staged_prices WHERE volume < 0))
) checks (table_name, column_name, check_name, failures)
