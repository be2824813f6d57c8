SELECT report_month, count(*) AS fund_count,
       sum((real_return > 0)::INTEGER)::BIGINT AS beat_inflation,
       sum((alpha_vs_index > 0)::INTEGER)::BIGINT AS beat_index,
       round(median(nominal_return::DOUBLE)::DECIMAL(38, 10), 4)::DECIMAL(18, 4) AS median_return,
       round((sum(nominal_return::DOUBLE * weight) / sum(weight))::DECIMAL(38, 13), 4)
           ::DECIMAL(18, 4)
           AS weighted_return
FROM (
    SELECT *, CASE WHEN total_monthly_volume_rub > 0 THEN total_monthly_volume_rub END AS weight
    FROM monthly_performance
)
WHERE nominal_return IS NOT NULL
GROUP BY report_month
