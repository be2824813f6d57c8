SELECT *,
       coalesce(ticker <> '' AND amount > 0 AND isfinite(amount), false)
           AND from_date IS NOT NULL AND to_date IS NOT NULL AS is_valid
FROM (
    SELECT request_id, upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker,
           amount, from_date, to_date
    FROM calculator_requests
)
