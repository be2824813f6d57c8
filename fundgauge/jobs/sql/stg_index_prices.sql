SELECT ticker AS index_ticker, trade_date, close_price, volume_rub
FROM typed_quotes
WHERE table_name = 'raw_index_prices' AND is_readable
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY ingested_at DESC, volume_rub DESC NULLS LAST, close_price DESC NULLS LAST) = 1
