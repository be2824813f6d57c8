SELECT *,
       round((100 * (product(1 + basket_return) OVER so_far - 1))::DECIMAL(38, 10), 2)
           ::DECIMAL(18, 2) AS cumulative_pct
FROM (
    SELECT request_id, report_month, count(*) AS member_count,
           round(avg(nominal_return)::DECIMAL(38, 10), 4)::DECIMAL(18, 4) AS basket_return
    FROM fund_performance
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY request_id ORDER BY report_month)
