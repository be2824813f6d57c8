SELECT load_day, count(*) AS row_count,
       count(*) FILTER (close IS NULL) AS null_closes,
       count(*) FILTER (close IS NOT NULL AND NOT is_readable) AS unreadable_rows,
       count(*) FILTER (load_day - trade_date > 7) AS late_rows,
       count(*) FILTER (f.fund_ticker IS NULL) AS unregistered_rows
FROM (SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS load_day FROM typed_quotes) q
LEFT JOIN stg_fund_info f ON f.fund_ticker = q.ticker
WHERE table_name = 'raw_fund_prices'
GROUP BY load_day
