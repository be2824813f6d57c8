-- The place of every covered fund in each of the dashboard's preset periods.
SELECT preset_months,
       (row_number() OVER (PARTITION BY preset_months ORDER BY real_growth DESC, fund_ticker))
           ::INTEGER AS place,
       fund_ticker, fund_name_ru AS fund_name, cumulative_nominal, cumulative_real, months_count
FROM (VALUES (3, 3), (6, 6), (12, 12), (36, 36), (0, 12)) AS presets(preset_months, lookback_months)
JOIN lookback_totals USING (lookback_months)
LEFT JOIN stg_fund_info USING (fund_ticker)
WHERE is_covered
