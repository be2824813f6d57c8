SELECT preset_months, place, fund_ticker, coalesce(fund_name, '') AS fund_name,
       if(cumulative_nominal < 0, '-', '+') || round(abs(cumulative_nominal) * 100, 1) || '%'
           AS nominal_label,
       if(cumulative_real < 0, '-', '+') || round(abs(cumulative_real) * 100, 1) || '%'
           AS real_label,
       place <= 5 AS on_chart
FROM preset_places
WHERE place <= 10
