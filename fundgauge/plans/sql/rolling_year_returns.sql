SELECT m.fund_ticker, m.report_month, count(*) AS months_count,
       round((product(1 + u.nominal_return) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
           AS cumulative_nominal,
       round((product(1 + u.real_return) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
           AS cumulative_real,
       round((product(1 + coalesce(u.index_return, 0)) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
           AS cumulative_index
FROM monthly_performance m
JOIN monthly_performance u
  ON u.fund_ticker = m.fund_ticker
 AND date_diff('month', u.report_month, m.report_month) BETWEEN 0 AND 11
WHERE u.real_return IS NOT NULL
GROUP BY ALL
HAVING months_count >= 10
