SELECT fund_ticker, count(*) AS months_count, stddev_samp(nominal_return) * sqrt(12) AS volatility,
       CASE WHEN count(alpha_vs_index) >= 12 THEN stddev_samp(alpha_vs_index) * sqrt(12) END
           AS tracking_error,
       CASE WHEN count(excess) >= 12 AND stddev_samp(excess) > 1e-12
            THEN avg(excess) / stddev_samp(excess) * sqrt(12) END AS sharpe_ratio
FROM (SELECT *, nominal_return - key_rate::DOUBLE / 1200 AS excess FROM monthly_performance)
WHERE nominal_return IS NOT NULL
GROUP BY fund_ticker
HAVING months_count >= 12
