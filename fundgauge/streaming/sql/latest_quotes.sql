SELECT *,
       round((close_price / nullif(prev_close, 0) - 1)::DECIMAL(38, 13), 4)::DECIMAL(18, 4)
           AS day_return
FROM (
    SELECT fund_ticker, trade_date, close_price, lag(trade_date) OVER by_day AS prev_date,
           lag(close_price) OVER by_day AS prev_close
    FROM stg_fund_prices
    WINDOW by_day AS (PARTITION BY fund_ticker ORDER BY trade_date)
    QUALIFY lead(trade_date) OVER by_day IS NULL
)
