SELECT fund_ticker, trade_date, prev_close, close_price, next_close,
       CASE WHEN earlier = close_price OR (earlier < 2 * close_price AND close_price < 2 * earlier)
            THEN 'rebound'
            WHEN next_close IS NULL THEN 'open'
            WHEN prev_close = next_close
              OR (prev_close < 2 * next_close AND next_close < 2 * prev_close)
            THEN 'spike'
            ELSE 'shift' END AS jump_kind,
       is_month_end
FROM (
    SELECT *, lag(close_price, 2) OVER by_day AS earlier,
           lag(close_price) OVER by_day AS prev_close,
           lead(close_price) OVER by_day AS next_close,
           trade_date = max(trade_date) OVER (PARTITION BY fund_ticker, last_day(trade_date))
               AS is_month_end
    FROM stg_fund_prices
    WINDOW by_day AS (PARTITION BY fund_ticker ORDER BY trade_date)
)
WHERE close_price <> prev_close AND (close_price >= 2 * prev_close OR prev_close >= 2 * close_price)
