-- Every fund's compounded returns over each standard lookback from 2024-06-18.
SELECT *,
       round((nominal_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_nominal,
       round((real_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_real,
       months_count >= 0.8 * lookback_months AS is_covered
FROM (
    SELECT lookback_months, fund_ticker, count(*) AS months_count,
           product(1 + nominal_return) AS nominal_growth,
           list_product(list_sort(list(1 + real_return))) AS real_growth
    FROM (VALUES (3), (6), (12), (36), (60)) AS lookbacks(lookback_months)
    JOIN monthly_performance ON report_month >= DATE '2024-06-01' - to_months(lookback_months)
    WHERE real_return IS NOT NULL
    GROUP BY ALL
)
