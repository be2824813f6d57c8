WITH picks AS (
    FROM usable_fund_prices
    QUALIFY row_number() OVER (PARTITION BY fund_ticker, trade_date, ingested_at
                               ORDER BY volume_rub DESC NULLS LAST, close_price DESC) = 1
), openers AS (
    FROM picks
    WINDOW by_load AS (PARTITION BY fund_ticker, trade_date ORDER BY ingested_at)
    QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER by_load
         OR volume_rub IS DISTINCT FROM lag(volume_rub) OVER by_load
)
SELECT fund_ticker, trade_date, (row_number() OVER by_load)::INTEGER AS version_no, close_price,
       volume_rub, ingested_at AS valid_from, lead(ingested_at) OVER by_load AS valid_to
FROM openers
WINDOW by_load AS (PARTITION BY fund_ticker, trade_date ORDER BY ingested_at)
QUALIFY count(*) OVER (PARTITION BY fund_ticker, trade_date) > 1
