-- DuckDB divides in doubles, so quotients pass through a wide decimal before they are rounded.
WITH moves AS (
    SELECT f.fund_ticker, report_month,
           round((f.month_end_price / nullif(f.prev_month_end_price, 0) - 1)::DECIMAL(38, 13), 4)
               ::DECIMAL(18, 4) AS nominal_return,
           round((x.month_end_price / nullif(x.prev_month_end_price, 0) - 1)::DECIMAL(38, 13), 4)
               ::DECIMAL(18, 4) AS index_return
    FROM fund_month_end f
    LEFT JOIN (FROM index_month_end WHERE index_ticker = 'IDX') x USING (report_month)
), traded AS (
    SELECT fund_ticker, date_trunc('month', trade_date)::DATE AS report_month,
           sum(volume_rub)::DECIMAL(26, 2) AS total_monthly_volume_rub
    FROM stg_fund_prices
    GROUP BY ALL
)
SELECT moves.*,
       round(((nominal_return - monthly_inflation) / nullif(1 + monthly_inflation, 0))
           ::DECIMAL(38, 11), 4)::DECIMAL(18, 4) AS real_return,
       (nominal_return - index_return)::DECIMAL(18, 4) AS alpha_vs_index,
       key_rate, total_monthly_volume_rub
FROM moves
JOIN traded USING (fund_ticker, report_month)
LEFT JOIN monthly_rates USING (report_month)
