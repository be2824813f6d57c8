SELECT * FROM stg_fund_prices ANTI JOIN stg_fund_info USING (fund_ticker)
