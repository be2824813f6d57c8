-- The chart requests with 1 to 20 entries, with open bounds filled in.
SELECT request_id, listed, coalesce(from_date, DATE '0001-01-01') AS first_day,
       coalesce(to_date, DATE '9999-12-31') AS last_day, show_index, show_inflation
FROM chart_requests
JOIN (SELECT request_id, list(DISTINCT fund_ticker) AS listed
      FROM chart_entries GROUP BY request_id HAVING count(*) <= 20) USING (request_id)
