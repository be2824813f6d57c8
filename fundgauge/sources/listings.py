"""Extract funds from listings of all securities.

A listing consists of all responses with the same ``fetched_at``. It does not indicate which
securities are funds, so they are identified by keywords in their names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lower, when

from fundgauge.functions.text import is_non_empty
from fundgauge.sources.json_blocks import extract_block_records
from fundgauge.sources.schemas import SECURITY_FIELDS

SECURITIES_BLOCK = "securities"

# Name substrings that identify a fund: ETF, three Russian legal forms, "fund" and "unit".
FUND_KEYWORDS = ("etf", "бпиф", "ипиф", "зпиф", "фонд", "пай")


def extract_securities(responses: DataFrame) -> DataFrame:
    """Return every raw listing record that has a ticker, with its ``fetched_at``."""
    records_df = extract_block_records(responses, SECURITIES_BLOCK, SECURITY_FIELDS)
    return records_df.filter(is_non_empty("secid")).select(
        *SECURITY_FIELDS, "fetched_at"
    )


def first_keyword_index(keywords: Sequence[str] = FUND_KEYWORDS) -> Column:
    """Return the zero-based index of the first keyword found in either security name, or null."""
    name = lower("secname")
    short_name = lower("shortname")
    matches = (
        when(name.contains(keyword) | short_name.contains(keyword), index)
        for index, keyword in enumerate(keywords)
    )
    return coalesce(*matches)


def extract_fund_rows(
    responses: DataFrame, keywords: Sequence[str] = FUND_KEYWORDS
) -> DataFrame:
    """Return funds from all listings as raw registry rows, using fetch time as ``ingested_at``."""
    # Use a single regex, since a per-keyword filter would lowercase the names once per keyword.
    pattern = "|".join(map(re.escape, keywords))
    is_fund = lower("secname").rlike(pattern) | lower("shortname").rlike(pattern)
    return (
        extract_securities(responses)
        .filter(is_fund)
        .withColumnRenamed("fetched_at", "ingested_at")
    )
