SELECT fund_ticker, last_day,
       CASE WHEN last_day IS NULL THEN 'backfill'
            WHEN last_day >= DATE '2024-06-18' THEN 'up_to_date'
            ELSE 'incremental' END AS sync_mode,
       coalesce(last_day + 1, DATE '2018-01-01') AS from_date,
       DATE '2024-06-17' AS till_date,
       from_date <= till_date AS needs_request
FROM (SELECT DISTINCT fund_ticker FROM typed_fund_info)
LEFT JOIN (SELECT ticker AS fund_ticker, max(trade_date) AS last_day
           FROM typed_quotes WHERE table_name = 'raw_fund_prices'
           GROUP BY ticker) USING (fund_ticker)
