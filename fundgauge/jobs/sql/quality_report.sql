SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_fund_info', 'fund_ticker', 'not_null',
     (SELECT count(*) FROM stg_fund_info WHERE fund_ticker IS NULL)),
    ('stg_fund_info', 'fund_ticker', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM stg_fund_info GROUP BY fund_ticker HAVING count(*) > 1))),
    ('stg_fund_prices', 'fund_ticker', 'not_null',
     (SELECT count(*) FROM stg_fund_prices WHERE fund_ticker IS NULL)),
    ('stg_fund_prices', 'trade_date', 'not_null',
     (SELECT count(*) FROM stg_fund_prices WHERE trade_date IS NULL)),
    ('stg_fund_prices', 'close_price', 'not_null',
     (SELECT count(*) FROM stg_fund_prices WHERE close_price IS NULL)),
    ('stg_fund_prices', 'fund_ticker', 'relationships', (SELECT count(*) FROM check_relationships)),
    ('stg_macro', 'report_month', 'not_null',
     (SELECT count(*) FROM stg_macro WHERE report_month IS NULL)),
    ('stg_macro', 'report_month', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM stg_macro GROUP BY report_month HAVING count(*) > 1)))
) AS checks(table_name, column_name, check_name, failures)
