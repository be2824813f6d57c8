SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY fund_ticker))::INTEGER AS place,
       fund_ticker, fund_name_ru AS fund_name
FROM (
    SELECT request_id, upper(regexp_replace(search_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS needle
    FROM search_requests
)
JOIN stg_fund_info ON contains(fund_ticker, needle) OR contains(upper(fund_name_ru), needle)
WHERE needle <> ''
QUALIFY place <= 8
