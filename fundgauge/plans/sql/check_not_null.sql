WITH cells AS (
    SELECT 'raw_fund_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_fund_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_fund_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_fund_prices)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_index_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_index_prices)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_macro', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_macro)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, null_count = 0 AS passed
FROM cells
GROUP BY table_name, column_name
