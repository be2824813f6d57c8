SELECT request_id, fund_ticker, report_month, nominal_return, real_return, index_return,
       alpha_vs_index, key_rate
FROM (SELECT *, unnest(listed) AS fund_ticker FROM accepted_charts)
JOIN monthly_performance USING (fund_ticker)
WHERE nominal_return IS NOT NULL AND report_month BETWEEN first_day AND last_day
ORDER BY 1, 2, 3
