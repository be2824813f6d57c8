-- The raw fund quotes that compete for their day.
SELECT ticker AS fund_ticker, *
FROM typed_quotes
WHERE table_name = 'raw_fund_prices' AND close IS NOT NULL AND is_readable
