SELECT fund_ticker,
       count(*) FILTER (index_return > 0) AS up_months,
       avg(nominal_return) FILTER (index_return > 0)
           / avg(index_return) FILTER (index_return > 0) AS up_capture,
       count(*) FILTER (index_return < 0) AS down_months,
       avg(nominal_return) FILTER (index_return < 0)
           / avg(index_return) FILTER (index_return < 0) AS down_capture
FROM monthly_performance
JOIN fund_month_end USING (fund_ticker, report_month)
WHERE alpha_vs_index IS NOT NULL AND months_since_prev = 1
GROUP BY fund_ticker
HAVING count(*) >= 12
