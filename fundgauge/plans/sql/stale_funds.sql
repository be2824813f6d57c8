SELECT fund_ticker, fund_name_ru AS fund_name, last_day,
       ((SELECT max(trade_date) FROM stg_index_prices
         WHERE index_ticker = 'IDX' AND trade_date <= DATE '2024-06-18') - last_day)
           ::INTEGER AS days_behind
FROM stg_fund_info
LEFT JOIN (
    SELECT fund_ticker, max(trade_date) AS last_day FROM stg_fund_prices
    WHERE trade_date <= DATE '2024-06-18'
    GROUP BY fund_ticker
) USING (fund_ticker)
WHERE last_day IS NULL OR days_behind > 7
