WITH members AS (
    SELECT preset_months, fund_ticker,
           if(preset_months = 0, DATE '0001-01-01', DATE '2024-06-18' - to_months(preset_months))
               AS first_day
    FROM preset_places
    WHERE place <= 5
), market AS (
    SELECT DISTINCT preset_months, b.*
    FROM members JOIN benchmark_months b ON report_month >= first_day
), steps AS (
    SELECT preset_months, 'fund' AS series_kind, members.fund_ticker AS series, report_month,
           nominal_return AS step
    FROM members
    LEFT JOIN monthly_performance m
      ON m.fund_ticker = members.fund_ticker AND report_month >= first_day
     AND nominal_return IS NOT NULL
    UNION ALL SELECT preset_months, 'index', 'IDX', report_month, index_return FROM market
    UNION ALL SELECT preset_months, 'inflation', 'inflation', report_month, monthly_inflation
              FROM market
)
SELECT preset_months, series_kind, series, report_month,
       strftime(report_month, '%Y-%m') AS month_label,
       round((100 * (product(1 + coalesce(step, 0)) OVER so_far - 1))::DECIMAL(38, 10), 2)
           ::DECIMAL(18, 2) AS cumulative_pct
FROM (SELECT DISTINCT preset_months, series_kind, series FROM steps)
JOIN (SELECT DISTINCT preset_months, report_month FROM steps
      WHERE series_kind = 'fund' AND step IS NOT NULL) USING (preset_months)
LEFT JOIN steps USING (preset_months, series_kind, series, report_month)
WINDOW so_far AS (PARTITION BY preset_months, series_kind, series ORDER BY report_month)
