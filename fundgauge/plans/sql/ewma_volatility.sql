-- The recursion unrolled: each return's weight shrinks by 0.94 for every return after it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fund_ticker ORDER BY trade_date) AS return_no
    FROM daily_returns
    WHERE daily_return IS NOT NULL
), ends AS (
    SELECT fund_ticker, date_trunc('month', trade_date)::DATE AS report_month,
           max(return_no) AS returns_seen
    FROM numbered
    GROUP BY ALL
)
SELECT fund_ticker, report_month, returns_seen,
       sqrt(252 * sum(if(return_no = 1, 1, 0.06) * pow(0.94, returns_seen - return_no)
                      * pow(daily_return, 2))) AS volatility
FROM ends
JOIN numbered USING (fund_ticker)
WHERE return_no <= returns_seen
GROUP BY ALL
