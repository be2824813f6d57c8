SELECT fund_ticker, trade_date, close_price, volume_rub
FROM usable_fund_prices
QUALIFY row_number() OVER (
    PARTITION BY fund_ticker, trade_date
    ORDER BY ingested_at DESC, volume_rub DESC NULLS LAST, close_price DESC) = 1
