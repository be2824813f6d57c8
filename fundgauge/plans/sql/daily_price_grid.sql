WITH wanted AS (
    SELECT fund_ticker, trade_date
    FROM (SELECT fund_ticker, min(trade_date) AS first_day, max(trade_date) AS last_day
          FROM stg_fund_prices GROUP BY fund_ticker)
    JOIN stg_index_prices ON trade_date BETWEEN first_day AND last_day
    WHERE index_ticker = 'IDX'
)
SELECT w.*, p.trade_date AS price_date, close_price,
       (w.trade_date - p.trade_date)::INTEGER AS stale_days
FROM wanted w
ASOF JOIN stg_fund_prices p ON p.fund_ticker = w.fund_ticker AND w.trade_date >= p.trade_date
