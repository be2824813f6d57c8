WITH ranked AS (
    SELECT fund_ticker, report_year,
           (1 + 5 * (rank() OVER (PARTITION BY report_year ORDER BY cumulative_real DESC) - 1)
                // count(*) OVER (PARTITION BY report_year))::INTEGER AS quintile
    FROM calendar_year_returns
    WHERE months_count >= 10
), moves AS (
    SELECT a.report_year AS from_year, a.quintile AS from_quintile,
           coalesce(b.quintile, 0) AS to_quintile, count(*) AS fund_count
    FROM ranked a
    LEFT JOIN ranked b ON b.fund_ticker = a.fund_ticker AND b.report_year = a.report_year + 1
    WHERE a.report_year + 1 IN (SELECT report_year FROM ranked)
    GROUP BY ALL
)
SELECT *, fund_count / sum(fund_count) OVER (PARTITION BY from_year, from_quintile) AS fund_share
FROM moves
