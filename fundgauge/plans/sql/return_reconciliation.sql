SELECT *,
       coalesce(abs(chained_growth - direct_growth) <= 0.0001 * months_count * abs(direct_growth),
                false)
           AS reconciles
FROM (
    SELECT fund_ticker, count(nominal_return) AS months_count,
           product(1 + nominal_return) AS chained_growth,
           arg_max(month_end_price, report_month)::DOUBLE
               / nullif(arg_min(month_end_price, report_month), 0) AS direct_growth
    FROM monthly_performance
    JOIN fund_month_end USING (fund_ticker, report_month)
    GROUP BY fund_ticker
)
WHERE months_count > 0
