SELECT *, (cumulative_nominal - cumulative_index)::DECIMAL(18, 4) AS excess_return
FROM (
    SELECT fund_ticker, year(report_month)::INTEGER AS report_year, count(*) AS months_count,
           round((product(1 + nominal_return) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
               AS cumulative_nominal,
           round((product(1 + coalesce(real_return, 0)) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
               AS cumulative_real,
           round((product(1 + coalesce(index_return, 0)) - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4)
               AS cumulative_index
    FROM monthly_performance
    WHERE nominal_return IS NOT NULL
    GROUP BY ALL
)
