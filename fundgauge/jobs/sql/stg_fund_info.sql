SELECT fund_ticker, fund_name_ru, fund_short_name, isin, list_level
FROM typed_fund_info
WHERE listlevel IS NULL OR list_level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fund_ticker
    ORDER BY ingested_at DESC, fund_name_ru DESC NULLS LAST, fund_short_name DESC NULLS LAST,
             isin DESC NULLS LAST, list_level DESC NULLS LAST) = 1
