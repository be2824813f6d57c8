WITH steps AS (
    SELECT request_id, 'fund' AS series_kind, fund_ticker AS series, report_month,
           nominal_return AS step
    FROM (SELECT request_id, unnest(listed) AS fund_ticker FROM accepted_charts)
    LEFT JOIN fund_performance USING (request_id, fund_ticker)
    UNION ALL
    SELECT request_id, 'index', 'IDX', report_month, index_return
    FROM benchmark_series JOIN accepted_charts USING (request_id) WHERE show_index IS NOT FALSE
    UNION ALL
    SELECT request_id, 'inflation', 'inflation', report_month, monthly_inflation
    FROM benchmark_series JOIN accepted_charts USING (request_id) WHERE show_inflation IS NOT FALSE
)
SELECT request_id, series_kind, series, report_month,
       round((100 * (product(1 + coalesce(step, 0)) OVER so_far - 1))::DECIMAL(38, 10), 2)
           ::DECIMAL(18, 2) AS cumulative_pct
FROM (SELECT DISTINCT request_id, series_kind, series FROM steps)
JOIN (SELECT DISTINCT request_id, report_month FROM fund_performance) USING (request_id)
LEFT JOIN steps USING (request_id, series_kind, series, report_month)
WINDOW so_far AS (PARTITION BY request_id, series_kind, series ORDER BY report_month)
