SELECT coalesce(level, 'all') AS tier, coalesce(month_text, year_text, 'all') AS period_label,
       sum(volume_rub)::DECIMAL(26, 2) AS turnover, count(*) AS price_days,
       count(DISTINCT fund_ticker) AS fund_count
FROM (
    SELECT p.*, strftime(trade_date, '%Y') AS year_text,
           strftime(trade_date, '%Y-%m') AS month_text,
           if(f.fund_ticker IS NULL, 'unregistered', coalesce(list_level::VARCHAR, 'unknown'))
               AS level
    FROM stg_fund_prices p
    LEFT JOIN stg_fund_info f USING (fund_ticker)
)
GROUP BY ROLLUP (level), ROLLUP (year_text, month_text)
HAVING price_days > 0
