SELECT ranking_month,
       count(place) AS leader_count,
       round((avg(nominal_return) FILTER (place IS NOT NULL))::DECIMAL(38, 11), 4)::DECIMAL(18, 4)
           AS leader_return,
       count(*) AS fund_count,
       round(avg(nominal_return)::DECIMAL(38, 11), 4)::DECIMAL(18, 4) AS market_return,
       max(index_return) AS index_return
FROM (SELECT *, (report_month - INTERVAL 1 MONTH)::DATE AS ranking_month FROM monthly_performance)
LEFT JOIN (FROM ranking_history WHERE place <= 5) USING (ranking_month, fund_ticker)
WHERE nominal_return IS NOT NULL AND ranking_month IN (SELECT ranking_month FROM ranking_history)
GROUP BY ranking_month
