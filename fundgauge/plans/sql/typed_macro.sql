-- Raw macro rows with their typed values.
SELECT *,
       CASE WHEN regexp_full_match(period, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
            THEN TRY_CAST(left(trim(period), 10) AS DATE) END AS report_month,
       CASE WHEN regexp_full_match(inflation_yoy, '[ 0-9.eE+-]+')
            THEN TRY_CAST(inflation_yoy AS DECIMAL(5, 2)) END AS inflation_value,
       CASE WHEN regexp_full_match(key_rate, '[ 0-9.eE+-]+')
            THEN TRY_CAST(key_rate AS DECIMAL(5, 2)) END AS key_value,
       CASE WHEN regexp_full_match(target_inflation, '[ 0-9.eE+-]+')
            THEN TRY_CAST(target_inflation AS DECIMAL(5, 2)) END AS target_value
FROM raw_macro
