SELECT ticker AS fund_ticker, count(*) AS rows_before, count(DISTINCT trade_date) AS rows_kept,
       count(*) - count(trade_date) AS rows_quarantined,
       count(trade_date) - count(DISTINCT trade_date) AS rows_superseded
FROM typed_quotes
WHERE table_name = 'raw_fund_prices'
GROUP BY ticker
