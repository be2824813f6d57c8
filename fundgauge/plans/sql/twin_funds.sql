WITH months AS (
    SELECT fund_ticker, date_trunc('month', trade_date)::DATE AS report_month,
           list((trade_date, close_price) ORDER BY trade_date) AS days, list(close_price) AS closes
    FROM stg_fund_prices
    GROUP BY ALL
), suspects AS (
    SELECT DISTINCT fund_ticker, min(fund_ticker) OVER (PARTITION BY days) AS twin_ticker
    FROM months
)
SELECT suspects.fund_ticker, twin_ticker, count(*) AS shared_months,
       min(ours.report_month) AS first_month, max(ours.report_month) AS last_month
FROM suspects
JOIN months ours ON ours.fund_ticker = suspects.fund_ticker
JOIN months theirs ON theirs.fund_ticker = twin_ticker AND theirs.days = ours.days
WHERE suspects.fund_ticker <> twin_ticker
GROUP BY ALL
HAVING len(list_distinct(flatten(list(ours.closes)))) >= 10
