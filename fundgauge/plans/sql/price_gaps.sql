SELECT fund_ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       count(*) AS missing_days
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY fund_ticker ORDER BY trade_date) AS run
    FROM (SELECT *, row_number() OVER (PARTITION BY fund_ticker ORDER BY trade_date) AS day_no
          FROM daily_price_grid)
    WHERE price_date < trade_date
)
GROUP BY fund_ticker, run
