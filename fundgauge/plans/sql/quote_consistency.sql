SELECT ticker AS fund_ticker, count(*) AS row_count,
       count(*) FILTER (top < bottom) AS high_below_low,
       count(*) FILTER (close_price > top OR close_price < bottom) AS close_outside,
       count(*) FILTER (opening > top OR opening < bottom) AS open_outside,
       count(*) FILTER (close_price <= 0) AS bad_close,
       count(*) FILTER (units < 0 OR volume_rub < 0) AS negative_trade
FROM (
    SELECT *, TRY_CAST(open AS DECIMAL(12, 4)) AS opening, TRY_CAST(high AS DECIMAL(12, 4)) AS top,
           TRY_CAST(low AS DECIMAL(12, 4)) AS bottom, TRY_CAST(volume AS DECIMAL(16, 2)) AS units
    FROM typed_quotes
    WHERE table_name = 'raw_fund_prices'
)
GROUP BY ticker
