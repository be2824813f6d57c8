"""Parse raw text into tickers, dates and numbers.

The parsers return null for invalid input, regardless of session settings. They match a regex first
because a plain cast is too lenient: it accepts ``2024`` or ``2024-01-05 junk`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    expr,
    lit,
    split,
    transform,
    trim,
    upper,
)

PRICE_TYPE = "decimal(12,4)"
MONEY_TYPE = "decimal(16,2)"
RATE_TYPE = "decimal(5,2)"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DATE_PATTERN = r"^ *(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_MANTISSA_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d+)? *\z"
_SMALL_EXPONENT_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?0*[12]?\d *\z"

# Matches letters, control characters and non-ASCII digits. Without these the cast is strict enough.
_SUSPECT_CHAR_PATTERN = "[^ -9]"


def is_non_empty(text: str) -> Column:
    """Check whether the text is neither null nor empty."""
    return expr(f"{text} IS NOT NULL AND {text} != ''")


def normalize_ticker(secid: Column | str) -> Column:
    """Trim spaces (but not tabs) from a feed ticker and convert it to upper case."""
    return upper(trim(secid))


def normalize_input(text: Column | str) -> Column:
    """Trim Unicode whitespace from user input and convert it to upper case."""
    return upper(btrim(text, lit(WHITE_SPACE)))


def ticker_entries(tickers: Column | str) -> Column:
    """Split comma-separated user input into normalized, non-empty entries, keeping duplicates."""
    entries = split(coalesce(tickers, lit("")), ",")
    return array_remove(transform(entries, normalize_input), "")


def read_date(text: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring a trailing time of day."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def read_int(text: str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero; null on overflow.

    Extreme exponents are cast via double, as expanding ``1e-999999999`` would stall the task.
    """
    return expr(f"""CASE
            WHEN {text} NOT RLIKE r'{_SUSPECT_CHAR_PATTERN}' OR {text} RLIKE r'{_SMALL_EXPONENT_PATTERN}'
                THEN try_cast({text} AS {decimal_type})
            WHEN {text} RLIKE r'{_NUMBER_PATTERN}'
                THEN try_cast(try_cast({text} AS DOUBLE) AS {decimal_type})
        END""")


def read_price(text: str) -> Column:
    """Parse a price to four decimal places."""
    return parse_decimal(text, PRICE_TYPE)


def read_money(text: str) -> Column:
    """Parse a monetary amount to two decimal places."""
    return parse_decimal(text, MONEY_TYPE)


def read_rate(text: str) -> Column:
    """Parse an annual rate in percent to two decimal places."""
    return parse_decimal(text, RATE_TYPE)


def parse_units(text: str) -> Column:
    """Parse a number of fund units, rounded to an integer."""
    return parse_decimal(text, "decimal(19,0)").try_cast("bigint")


def read_double(text: str) -> Column:
    """Parse a finite number as a double."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({number}) < double('inf')"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite} THEN {number} END"
    )
