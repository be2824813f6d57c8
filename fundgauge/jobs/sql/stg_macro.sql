SELECT report_month, inflation_rate, key_rate, target_inflation
FROM usable_macro
QUALIFY row_number() OVER (
    PARTITION BY report_month
    ORDER BY ingested_at DESC, inflation_rate DESC NULLS LAST, key_rate DESC NULLS LAST,
             target_inflation DESC NULLS LAST) = 1
