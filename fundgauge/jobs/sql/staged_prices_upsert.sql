WITH winners AS (
    SELECT fund_ticker, trade_date, close_price, volume_rub, ingested_at, is_final
    FROM usable_fund_prices, (VALUES (false), (true)) AS states(is_final)
    WHERE is_final OR epoch(ingested_at) < epoch(DATE '2024-04-01')
    QUALIFY row_number() OVER (
        PARTITION BY is_final, fund_ticker, trade_date
        ORDER BY ingested_at DESC, volume_rub DESC NULLS LAST, close_price DESC) = 1
)
SELECT n.* EXCLUDE (is_final),
       CASE WHEN o.is_final IS NULL THEN 'inserted'
            WHEN n.close_price <> o.close_price OR n.volume_rub IS DISTINCT FROM o.volume_rub
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM winners WHERE is_final) n
LEFT JOIN (FROM winners WHERE NOT is_final) o USING (fund_ticker, trade_date)
