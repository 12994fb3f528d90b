-- uses: staged_prices, standing_notices
WITH priced AS (FROM staged_prices WHERE close > 0)
SELECT n.ticker, ex_date, next.date, new_shares / old_shares AS ratio,
    previous.close::DOUBLE / next.close::DOUBLE AS observed_ratio,
    abs(ln(observed_ratio / ratio)) < abs(ln(observed_ratio)) AS applies
FROM (FROM standing_notices WHERE action_type = 'split' AND new_shares > 0 AND old_shares > 0) n
ASOF LEFT JOIN priced previous ON previous.ticker = n.ticker AND previous.date < ex_date
ASOF LEFT JOIN priced next ON next.ticker = n.ticker AND next.date >= ex_date
