SELECT DISTINCT report_month, index_return, m.key_rate, monthly_inflation
FROM monthly_performance m
LEFT JOIN monthly_rates USING (report_month)
WHERE index_return IS NOT NULL
