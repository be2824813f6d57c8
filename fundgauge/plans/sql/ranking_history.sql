WITH totals AS (
    SELECT ranking_month, fund_ticker, count(*) AS months_count,
           list_product(list_sort(list(1 + real_return))) AS growth
    FROM (SELECT DISTINCT report_month AS ranking_month
          FROM monthly_performance WHERE real_return IS NOT NULL)
    JOIN monthly_performance
      ON report_month BETWEEN ranking_month - INTERVAL 12 MONTH AND ranking_month
    WHERE real_return IS NOT NULL
    GROUP BY ALL
    HAVING months_count >= 10
), ranked AS (
    SELECT ranking_month,
           (row_number() OVER (PARTITION BY ranking_month ORDER BY growth DESC, fund_ticker))
               ::INTEGER AS place,
           fund_ticker, round((growth - 1)::DECIMAL(38, 12), 4)::DECIMAL(18, 4) AS cumulative_real,
           months_count
    FROM totals
    QUALIFY place <= 10
)
SELECT r.*, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p
  ON p.fund_ticker = r.fund_ticker AND p.ranking_month = r.ranking_month - INTERVAL 1 MONTH
