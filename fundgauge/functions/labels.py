"""Label formatting for tables and chart axes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

NO_VALUE = "—"


def percent_label(fraction: str) -> Column:
    """Format a decimal return as a signed percentage with one decimal place, such as ``+1.3%``.

    Null becomes a dash. The sign is taken before rounding, so a tiny loss shows as ``-0.0%``.
    """
    sign = f"if({fraction} < 0, '-', '+')"
    magnitude = f"string(round(abs({fraction}) * 100, 1))"
    return expr(f"coalesce({sign} || {magnitude} || '%', '{NO_VALUE}')")


def month_label(month: str) -> Column:
    """Format a month as ``yyyy-MM``."""
    return expr(f"substring_index(string({month}), '-', 2)")
