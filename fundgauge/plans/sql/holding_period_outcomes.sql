WITH usable AS (
    FROM monthly_performance WHERE real_return IS NOT NULL
), periods AS (
    SELECT s.fund_ticker, holding_months, s.report_month AS first_month,
           round((product(1 + u.real_return) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS result
    FROM usable s, usable u, (VALUES (3), (6), (12), (36)) AS lengths(holding_months)
    WHERE u.fund_ticker = s.fund_ticker
      AND date_diff('month', s.report_month, u.report_month) BETWEEN 0 AND holding_months - 1
    GROUP BY s.fund_ticker, holding_months, s.report_month
    HAVING count(*) >= 0.8 * holding_months
       AND date_diff('month', s.report_month, max(u.report_month)) = holding_months - 1
)
SELECT fund_ticker, holding_months, count(*) AS period_count,
       count(*) FILTER (result > 0) AS winning_periods, min(result) AS worst_real,
       max(result) AS best_real, first(first_month ORDER BY result DESC, first_month) AS best_start
FROM periods
GROUP BY ALL
