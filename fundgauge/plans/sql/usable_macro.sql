-- The raw macro rows that compete for their month.
SELECT report_month, inflation_value AS inflation_rate, key_value AS key_rate,
       target_value AS target_inflation, ingested_at
FROM typed_macro t
WHERE report_month IS NOT NULL
  AND (t.inflation_yoy IS NULL OR inflation_value IS NOT NULL)
  AND (t.key_rate IS NULL OR key_value IS NOT NULL)
  AND (t.target_inflation IS NULL OR target_value IS NOT NULL)
