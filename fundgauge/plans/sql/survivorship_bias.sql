SELECT *, (survivor_return - market_return)::DECIMAL(18, 4) AS survivor_bias
FROM (
    SELECT year(report_month)::INTEGER AS report_year,
           count(real_return) AS fund_months,
           count(surviving) AS survivor_months,
           round(avg(real_return)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS market_return,
           round(avg(surviving)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS survivor_return
    FROM (
        SELECT *,
               CASE WHEN fund_ticker IN (SELECT fund_ticker FROM stg_fund_info)
                    THEN real_return END AS surviving
        FROM monthly_performance
        WHERE real_return IS NOT NULL
    )
    GROUP BY report_year
)
