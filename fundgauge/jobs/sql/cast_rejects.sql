WITH quotes AS (FROM typed_quotes WHERE table_name = 'raw_index_prices' OR close IS NOT NULL)
SELECT table_name, column_name, bad_text, count(*) AS row_count
FROM (
    SELECT table_name, 'tradedate' AS column_name, tradedate AS bad_text
    FROM quotes WHERE trade_date IS NULL
    UNION ALL SELECT table_name, 'close', close FROM quotes WHERE close_price IS NULL
    UNION ALL SELECT table_name, 'value', value FROM quotes WHERE volume_rub IS NULL
    UNION ALL SELECT 'raw_fund_info', 'listlevel', listlevel
              FROM typed_fund_info WHERE list_level IS NULL
    UNION ALL SELECT 'raw_macro', 'period', period FROM typed_macro WHERE report_month IS NULL
    UNION ALL SELECT 'raw_macro', 'key_rate', key_rate FROM typed_macro WHERE key_value IS NULL
    UNION ALL SELECT 'raw_macro', 'inflation_yoy', inflation_yoy
              FROM typed_macro WHERE inflation_value IS NULL
    UNION ALL SELECT 'raw_macro', 'target_inflation', target_inflation
              FROM typed_macro WHERE target_value IS NULL
)
WHERE bad_text IS NOT NULL
GROUP BY ALL
