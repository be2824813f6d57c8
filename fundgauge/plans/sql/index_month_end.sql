SELECT *,
       lag(month_end_price) OVER by_month AS prev_month_end_price,
       date_diff('month', lag(report_month) OVER by_month, report_month)::INTEGER
           AS months_since_prev
FROM (
    SELECT index_ticker, date_trunc('month', trade_date)::DATE AS report_month,
           max(trade_date) AS month_end_date,
           arg_max_null(close_price, trade_date) AS month_end_price, count(*) AS trading_days
    FROM stg_index_prices
    GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY index_ticker ORDER BY report_month)
