SELECT fund_ticker, report_month, m.fund_ticker IS NOT NULL AS has_price,
       round((100 * (product(1 + coalesce(nominal_return, 0)) OVER so_far - 1))::DECIMAL(38, 10), 2)
           ::DECIMAL(18, 2) AS nominal_pct,
       round((100 * (product(1 + coalesce(real_return, 0)) OVER so_far - 1))::DECIMAL(38, 10), 2)
           ::DECIMAL(18, 2) AS real_pct
FROM (
    SELECT fund_ticker,
           unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE
               AS report_month
    FROM monthly_performance
    GROUP BY fund_ticker
)
LEFT JOIN monthly_performance m USING (fund_ticker, report_month)
WINDOW so_far AS (PARTITION BY fund_ticker ORDER BY report_month)
