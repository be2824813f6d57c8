-- The cleaned, non-empty entries of every chart request's ticker list.
SELECT request_id, entry_no,
       upper(regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS fund_ticker
FROM (
    SELECT request_id, unnest(string_split(tickers, ',')) AS entry,
           generate_subscripts(string_split(tickers, ','), 1) AS entry_no
    FROM chart_requests
)
WHERE fund_ticker <> ''
