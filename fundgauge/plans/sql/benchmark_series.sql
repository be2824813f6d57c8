SELECT request_id, b.*
FROM accepted_charts
JOIN benchmark_months b ON report_month BETWEEN first_day AND last_day
ORDER BY 1, 2
