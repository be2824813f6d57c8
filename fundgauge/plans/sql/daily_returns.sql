SELECT fund_ticker, trade_date, close_price,
       (close_price - lag(close_price) OVER by_day)::DOUBLE
           / nullif(lag(close_price) OVER by_day, 0)
           AS daily_return,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS avg_close_20,
       CASE WHEN count(*) OVER recent = 20 THEN avg(volume_rub) OVER recent END AS avg_turnover_20
FROM stg_fund_prices
WINDOW by_day AS (PARTITION BY fund_ticker ORDER BY trade_date),
       recent AS (PARTITION BY fund_ticker ORDER BY trade_date ROWS 19 PRECEDING)
