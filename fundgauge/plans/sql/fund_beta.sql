SELECT fund_ticker, count(*) AS months_count,
       CASE WHEN count(DISTINCT index_return) > 1
            THEN regr_slope(nominal_return, index_return) END AS beta,
       CASE WHEN count(DISTINCT index_return) > 1
            THEN regr_intercept(nominal_return, index_return) END AS intercept,
       CASE WHEN count(DISTINCT index_return) > 1 AND count(DISTINCT nominal_return) > 1
            THEN regr_r2(nominal_return, index_return) END AS r_squared
FROM monthly_performance
WHERE nominal_return IS NOT NULL AND index_return IS NOT NULL
GROUP BY fund_ticker
HAVING months_count >= 12
