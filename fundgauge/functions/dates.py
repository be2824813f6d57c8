"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    split,
    timestamp_seconds,
    trunc,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of its month, which is the month key throughout the project."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(day) * 12 + F.month(day)


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {_SECONDS_PER_DAY})))"
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal that allows Parquet predicate pushdown."""
    return timestamp_seconds(
        lit(int(datetime.combine(day, time(), timezone.utc).timestamp()))
    )


def filter_months_between(months: str, start: str, end: str) -> Column:
    """Filter an array to the entries whose ``report_month`` is between two inclusive bounds.

    A null bound leaves that side unbounded.
    """
    is_outside = f"entry.report_month < {start} OR entry.report_month > {end}"
    return expr(f"filter({months}, entry -> ({is_outside}) IS NOT TRUE)")


def period_start_text(period: Column) -> Column:
    """Reformat ``month.year`` as ``year-month-01``; null unless there is exactly one dot.

    The parts remain unvalidated strings, since date validation happens in staging.
    """
    parts = split(period, r"\.")
    month = regexp_replace(get(parts, 0), r"^(\d)\z", "0$1")
    return when(size(parts) == 2, concat_ws("-", get(parts, 1), month, lit("01")))
