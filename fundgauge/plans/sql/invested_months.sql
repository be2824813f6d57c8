-- The months over which each valid investment runs.
SELECT request_id, amount, m.*
FROM checked_investments
JOIN monthly_performance m ON fund_ticker = ticker AND report_month BETWEEN from_date AND to_date
WHERE is_valid AND nominal_return IS NOT NULL
