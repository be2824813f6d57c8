SELECT fund_ticker, year(trade_date)::INTEGER AS report_year, count(*) AS market_days,
       count(*) FILTER (turnover > 0) AS traded_days, median(turnover) AS median_turnover,
       1000000 * avg(abs(daily_return) / turnover) FILTER (turnover > 0) AS price_impact
FROM (
    SELECT fund_ticker, trade_date, daily_return, greatest(volume_rub, 0)::DOUBLE AS turnover
    FROM daily_price_grid
    LEFT JOIN stg_fund_prices USING (fund_ticker, trade_date)
    LEFT JOIN daily_returns USING (fund_ticker, trade_date)
)
GROUP BY ALL
