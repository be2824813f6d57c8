SELECT fund_ticker, date_trunc('month', trade_date)::DATE AS report_month,
       arg_min(opening, trade_date) AS open_price, max(top) AS high_price, min(bottom) AS low_price,
       arg_max(close_price, trade_date) AS close_price, sum(traded)::BIGINT AS units,
       sum(volume_rub)::DECIMAL(26, 2) AS turnover, count(*) AS trading_days
FROM (
    SELECT *, TRY_CAST(open AS DECIMAL(12, 4)) AS opening, TRY_CAST(high AS DECIMAL(12, 4)) AS top,
           TRY_CAST(low AS DECIMAL(12, 4)) AS bottom, TRY_CAST(volume AS BIGINT) AS traded
    FROM usable_fund_prices
    QUALIFY row_number() OVER (
        PARTITION BY fund_ticker, trade_date
        ORDER BY ingested_at DESC, volume_rub DESC NULLS LAST, close_price DESC,
                 opening DESC NULLS LAST, top DESC NULLS LAST, bottom DESC NULLS LAST,
                 traded DESC NULLS LAST) = 1
)
GROUP BY ALL
