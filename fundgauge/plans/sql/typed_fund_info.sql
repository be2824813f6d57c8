-- Raw registry rows with their cleaned values.
SELECT upper(trim(secid, ' ')) AS fund_ticker,
       trim(secname, ' ') AS fund_name_ru,
       trim(shortname, ' ') AS fund_short_name,
       trim(isin, ' ') AS isin,
       CASE WHEN regexp_full_match(listlevel, ' *[+-]?\d+ *')
            THEN TRY_CAST(listlevel AS INTEGER) END AS list_level,
       listlevel,
       ingested_at
FROM raw_fund_info
