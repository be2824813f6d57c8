SELECT report_month, key_rate,
       CASE WHEN inflation_rate >= -100
            THEN (pow(1 + inflation_rate / 100, 1 / 12) - 1)::DECIMAL(18, 4) END
                AS monthly_inflation
FROM stg_macro
