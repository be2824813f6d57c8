"""Explicit schemas for all tables that are read. Schemas are never inferred from files."""

from fundgauge.sources.tables import PartitionLayout

# Daily quote metrics. Like all raw fields, they are stored as unparsed strings.
QUOTE_METRICS = ("open", "high", "low", "close", "volume", "value")
QUOTE_FIELDS = ("secid", "tradedate", *QUOTE_METRICS)
SECURITY_FIELDS = ("secid", "secname", "shortname", "isin", "listlevel")
MACRO_FIELDS = ("period", "key_rate", "inflation_yoy", "target_inflation")

RESPONSE_KEY = ["response_id", "fetched_at"]

# Per-fund date ranges to reload.
DATE_RANGE_SCHEMA = "fund_ticker string, from_date date, till_date date"

_RESPONSE_KEY_SCHEMA = "response_id bigint, fetched_at timestamp"
_RESPONSE_SCHEMA = f"{_RESPONSE_KEY_SCHEMA}, error string, body string"
_PAGE_KEY_SCHEMA = f"{_RESPONSE_KEY_SCHEMA}, request_key string"
_PAGE_SCHEMA = (
    f"{_PAGE_KEY_SCHEMA}, page_start int, attempt int, error string, body string"
)
_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp"
_STAGED_QUOTE_SCHEMA = (
    "trade_date date, close_price decimal(12,4), volume_rub decimal(16,2)"
)


def _build_raw_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in fields) + ", ingested_at timestamp"


RAW_TABLES = {
    "raw_fund_info": _build_raw_schema(SECURITY_FIELDS),
    "raw_fund_prices": _build_raw_schema(QUOTE_FIELDS),
    "raw_index_prices": _build_raw_schema(QUOTE_FIELDS),
    "raw_macro": _build_raw_schema(MACRO_FIELDS),
}

# Landing tables for external input: remote service responses and user requests.
LANDED_TABLES = {
    "registry_responses": _RESPONSE_SCHEMA,
    "price_pages": _PAGE_SCHEMA,
    "index_pages": _PAGE_SCHEMA,
    "macro_responses": _RESPONSE_SCHEMA,
    "calculator_requests": (
        f"{_REQUEST_SCHEMA}, ticker string, amount double, from_date date, to_date date"
    ),
    "chart_requests": (
        f"{_REQUEST_SCHEMA}, tickers string, from_date date, to_date date, show_index boolean, "
        "show_inflation boolean"
    ),
    "ranking_requests": f"{_REQUEST_SCHEMA}, lookback_months int, top_n int",
    "search_requests": f"{_REQUEST_SCHEMA}, search_text string",
}

# Tables that jobs write and later read back.
DERIVED_TABLES = {
    "stg_fund_info": (
        "fund_ticker string, fund_name_ru string, fund_short_name string, isin string, "
        "list_level int"
    ),
    "stg_fund_prices": f"fund_ticker string, {_STAGED_QUOTE_SCHEMA}",
    "stg_index_prices": f"index_ticker string, {_STAGED_QUOTE_SCHEMA}",
    "stg_macro": (
        "report_month date, inflation_rate decimal(5,2), key_rate decimal(5,2), "
        "target_inflation decimal(5,2)"
    ),
    "monthly_performance": (
        "fund_ticker string, report_month date, nominal_return decimal(18,4), "
        "index_return decimal(18,4), real_return decimal(18,4), alpha_vs_index decimal(18,4), "
        "key_rate decimal(5,2), total_monthly_volume_rub decimal(26,2)"
    ),
    "loaded_price_pages": _PAGE_KEY_SCHEMA,
    "loaded_index_pages": _PAGE_KEY_SCHEMA,
    "loaded_macro_responses": _RESPONSE_KEY_SCHEMA,
    "compacted_fund_prices": _build_raw_schema(QUOTE_FIELDS),
    "last_days": "fund_ticker string, last_day date",
    "clean_prices": (
        f"fund_ticker string, {_STAGED_QUOTE_SCHEMA}, ingested_at timestamp, run_no int, "
        "before_run struct<close_price: decimal(12,4), volume_rub: decimal(16,2)>"
    ),
    "fund_calendars": "fund_ticker string, months array<date>",
    "month_ends": (
        "fund_ticker string, report_month date, month_end_price decimal(12,4), "
        "total_monthly_volume_rub decimal(26,2)"
    ),
    "market_months": (
        "report_month date, index_return decimal(18,4), key_rate decimal(5,2), "
        "monthly_inflation decimal(18,4)"
    ),
    "latest_quotes": (
        "fund_ticker string, trade_date date, close_price decimal(12,4), prev_date date, "
        "prev_close decimal(12,4), day_return decimal(18,4), "
        "last_days array<struct<trade_date: date, ingested_at: timestamp, "
        "volume_rub: decimal(16,2), close_price: decimal(12,4)>>"
    ),
    "load_counts": (
        "load_day date, row_count bigint, null_closes bigint, unreadable_rows bigint, "
        "late_rows bigint, unregistered_rows bigint"
    ),
    "calculator_answers": (
        "request_id bigint, ticker string, amount double, from_date date, to_date date, "
        "status string, months_count bigint, cumulative_nominal decimal(18,4), "
        "cumulative_real decimal(18,4), nominal_final_value double, real_final_value double"
    ),
}

SCHEMAS = {**RAW_TABLES, **LANDED_TABLES, **DERIVED_TABLES}

# Primary key columns of the tables that support upserts.
TABLE_KEYS = {
    "monthly_performance": ("fund_ticker", "report_month"),
    "clean_prices": ("fund_ticker", "trade_date"),
    "month_ends": ("fund_ticker", "report_month"),
    "fund_calendars": ("fund_ticker",),
    "latest_quotes": ("fund_ticker",),
}

# Partition layouts that let merges and reports prune to the periods and funds they need.
LAYOUTS = {
    "monthly_performance": PartitionLayout(
        "report_month", months=12, hashed_by="fund_ticker"
    ),
    "clean_prices": PartitionLayout("trade_date", months=6, hashed_by="fund_ticker"),
    "month_ends": PartitionLayout("report_month", months=12, hashed_by="fund_ticker"),
}
