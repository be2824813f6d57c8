WITH wanted AS (
    SELECT request_id, date_trunc('month', make_timestamp(epoch_us(requested_at))) AS this_month,
           coalesce(lookback_months, 12) AS lookback, coalesce(top_n, 10) AS places
    FROM ranking_requests
    WHERE lookback BETWEEN 1 AND 60 AND places BETWEEN 1 AND 50
), totals AS (
    SELECT request_id, lookback, places, fund_ticker, count(*) AS months_count,
           product(1 + nominal_return) AS nominal_growth,
           list_product(list_sort(list(1 + real_return))) AS real_growth
    FROM wanted
    JOIN monthly_performance ON report_month >= this_month - to_months(lookback)
    WHERE real_return IS NOT NULL
    GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY real_growth DESC, fund_ticker))
           ::INTEGER AS place,
       fund_ticker, fund_name_ru AS fund_name,
       round((nominal_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_nominal,
       round((real_growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_real,
       months_count
FROM totals
LEFT JOIN stg_fund_info USING (fund_ticker)
WHERE months_count >= 0.8 * lookback
QUALIFY place <= places
