WITH days AS (
    SELECT *, max(close_price) OVER (PARTITION BY fund_ticker ORDER BY trade_date) AS peak
    FROM stg_fund_prices
    WHERE close_price > 0
), troughs AS (
    SELECT fund_ticker, peak, (close_price / peak - 1)::DECIMAL(38, 13) AS fall,
           CASE WHEN close_price < peak THEN trade_date END AS trough_date
    FROM days
    QUALIFY row_number() OVER (PARTITION BY fund_ticker ORDER BY fall, trade_date) = 1
)
SELECT fund_ticker, round(fall, 4)::DECIMAL(18, 4) AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND close_price = t.peak) AS peak_date,
       trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close_price >= t.peak) AS recovery_date
FROM troughs t
JOIN days USING (fund_ticker)
GROUP BY fund_ticker, fall, trough_date
