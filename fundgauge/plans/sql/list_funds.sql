SELECT fund_ticker, fund_name_ru AS fund_name, isin, list_level FROM stg_fund_info ORDER BY 1
