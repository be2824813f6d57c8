WITH lists AS (
    SELECT request_id, sum(repeats) AS entries, list(fund_ticker ORDER BY first_no) AS listed,
           list(fund_ticker ORDER BY first_no) FILTER (NOT is_known) AS strangers
    FROM (
        SELECT request_id, fund_ticker, count(*) AS repeats, min(entry_no) AS first_no,
               fund_ticker IN (SELECT fund_ticker FROM stg_fund_info) AS is_known
        FROM chart_entries
        GROUP BY request_id, fund_ticker
    )
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN entries IS NULL THEN 'empty' WHEN entries > 20 THEN 'too_many' ELSE 'ok' END
           AS status,
       coalesce(entries, 0)::INTEGER AS entry_count,
       coalesce(listed, []) AS ticker_list,
       coalesce(strangers, []) AS unknown_tickers
FROM chart_requests
LEFT JOIN lists USING (request_id)
