SELECT request_id, count(*) AS months_count,
       amount * product(1 + nominal_return) AS fund_value,
       amount * product(1 + coalesce(index_return, 0)) AS index_value,
       amount * product(1 + coalesce(key_rate, 0) / 1200) AS deposit_value,
       count(index_return) AS index_months, count(key_rate) AS deposit_months
FROM invested_months
GROUP BY request_id, amount
