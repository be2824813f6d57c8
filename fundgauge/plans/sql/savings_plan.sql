-- An instalment grows by its own month's return and by all later ones.
SELECT request_id, count(*) AS months_count, amount / count(*) AS instalment,
       amount * avg(growth_to_end) AS plan_value,
       amount * product(1 + nominal_return) AS lump_sum_value
FROM (
    SELECT *, product(1 + nominal_return) OVER (PARTITION BY request_id ORDER BY report_month DESC)
                  AS growth_to_end
    FROM invested_months
)
GROUP BY request_id, amount
