WITH spans AS (
    SELECT fund_ticker, min(trade_date) AS first_day, max(trade_date) AS last_day,
           arg_max(close_price, trade_date) AS last_close
    FROM stg_fund_prices
    GROUP BY fund_ticker
), totals AS (
    SELECT fund_ticker, count(*) AS used,
           product(1 + nominal_return)::DECIMAL(30, 13) AS nominal_growth,
           product(1 + coalesce(real_return, 0))::DECIMAL(30, 13) AS real_growth
    FROM monthly_performance
    WHERE nominal_return IS NOT NULL
      AND report_month BETWEEN DATE '2023-06-18' AND DATE '2024-06-18'
    GROUP BY fund_ticker
)
SELECT fund_ticker, fund_name_ru AS fund_name, list_level, first_day, last_day, last_close,
       coalesce(used, 0) AS months_count,
       round(nominal_growth - 1, 4)::DECIMAL(18, 4) AS cumulative_nominal,
       round(real_growth - 1, 4)::DECIMAL(18, 4) AS cumulative_real,
       round(100000 * nominal_growth, 2)::DOUBLE AS nominal_final_value,
       round(100000 * real_growth, 2)::DOUBLE AS real_final_value,
       coalesce(if(cumulative_real < 0, '-', '+') || round(abs(cumulative_real) * 100, 1) || '%',
                '—')
           AS real_label
FROM stg_fund_info
LEFT JOIN spans USING (fund_ticker)
LEFT JOIN totals USING (fund_ticker)
