WITH picks AS (
    SELECT *, [inflation_rate, key_rate, target_inflation] AS figures
    FROM usable_macro
    QUALIFY row_number() OVER (
        PARTITION BY report_month, ingested_at
        ORDER BY inflation_rate DESC NULLS LAST, key_rate DESC NULLS LAST,
                 target_inflation DESC NULLS LAST) = 1
), openers AS (
    FROM picks
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY report_month ORDER BY ingested_at)
)
SELECT report_month, (row_number() OVER by_load)::INTEGER AS version_no,
       inflation_rate, key_rate, target_inflation,
       ingested_at AS valid_from, lead(ingested_at) OVER by_load AS valid_to
FROM openers
WINDOW by_load AS (PARTITION BY report_month ORDER BY ingested_at)
QUALIFY count(*) OVER (PARTITION BY report_month) > 1
