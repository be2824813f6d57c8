SELECT lookback_months, fund_ticker, months_count, cumulative_nominal, cumulative_real, is_covered,
       CASE WHEN is_covered
            THEN rank() OVER (PARTITION BY lookback_months, is_covered
                              ORDER BY cumulative_real DESC)
       END AS real_rank
FROM lookback_totals
