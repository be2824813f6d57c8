WITH members AS (
    SELECT request_id, unnest(listed) AS ticker FROM accepted_charts
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS request_count
    FROM members a JOIN members b ON a.request_id = b.request_id AND a.ticker < b.ticker
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, request_count, count(*) AS months_count,
       CASE WHEN count(DISTINCT a.nominal_return) > 1 AND count(DISTINCT b.nominal_return) > 1
            THEN corr(a.nominal_return, b.nominal_return) END AS correlation
FROM pairs
JOIN monthly_performance a ON a.fund_ticker = ticker_a
JOIN monthly_performance b ON b.fund_ticker = ticker_b AND b.report_month = a.report_month
WHERE a.nominal_return IS NOT NULL AND b.nominal_return IS NOT NULL
GROUP BY ticker_a, ticker_b, request_count
HAVING months_count >= 12
