SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count
FROM (
    SELECT table_name, ticker || '|' || trade_date AS key_text, ingested_at FROM typed_quotes
    UNION ALL SELECT 'raw_fund_info', fund_ticker, ingested_at FROM typed_fund_info
    UNION ALL SELECT 'raw_macro', report_month::VARCHAR, ingested_at FROM typed_macro
)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
