"""Default parameter values shared by reports and jobs."""

from datetime import date

# Default reporting date. It is fixed so that library calls are reproducible; the CLI passes the
# current UTC date instead.
AS_OF = date(2024, 6, 18)

# Backfill start date for a fund with no stored prices.
BACKFILL_START = date(2018, 1, 1)

# Ticker of the benchmark stock index.
INDEX_TICKER = "IDX"

# Historical as-of dates at which the monthly table is rebuilt to detect restated returns.
AUDIT_DAYS = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 4, 1))

# Incremental merges build their initial tables from data ingested before these dates.
PRICES_MERGED_SINCE = date(2024, 4, 1)
MONTHS_MERGED_SINCE = date(2024, 6, 1)

# Forecast models are trained on months before these dates and tested on the rest.
INFLATION_MODEL_CUTOFF = date(2023, 7, 1)
TURNOVER_MODEL_CUTOFF = date(2024, 1, 1)
