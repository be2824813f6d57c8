-- Raw fund and index quotes with their typed values, and whether all typed text was readable.
SELECT *,
       trade_date IS NOT NULL
           AND (close IS NULL OR close_price IS NOT NULL)
           AND (value IS NULL OR volume_rub IS NOT NULL) AS is_readable
FROM (
    SELECT *,
           upper(trim(secid, ' ')) AS ticker,
           CASE WHEN regexp_full_match(tradedate, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
                THEN TRY_CAST(left(trim(tradedate), 10) AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(close, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(close AS DECIMAL(12, 4)) END AS close_price,
           CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(value AS DECIMAL(16, 2)) END AS volume_rub
    FROM (
        SELECT 'raw_fund_prices' AS table_name, * FROM raw_fund_prices
        UNION ALL
        SELECT 'raw_index_prices', * FROM raw_index_prices
    )
)
