WITH totals AS (
    SELECT request_id, count(*) AS used, product(1 + nominal_return) AS nominal_growth,
           product(1 + coalesce(real_return, 0)) AS real_growth
    FROM invested_months
    GROUP BY request_id
)
SELECT request_id, ticker, amount, from_date, to_date,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN used IS NULL THEN 'no_data' ELSE 'ok' END
           AS status,
       CASE WHEN is_valid THEN coalesce(used, 0) END AS months_count,
       round((nominal_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_nominal,
       round((real_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_real,
       round(printf('%.15g', amount * nominal_growth)::DECIMAL(38, 16), 2)::DOUBLE
           AS nominal_final_value,
       round(printf('%.15g', amount * real_growth)::DECIMAL(38, 16), 2)::DOUBLE AS real_final_value
FROM checked_investments
LEFT JOIN totals USING (request_id)
