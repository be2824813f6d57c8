"""Track paginated fetches of price history and convert their pages into raw quote rows.

A fetch consists of all responses with the same ``request_key`` and ``fetched_at``. It requests
offsets 0, 100, 200 and so on, with up to three attempts each, until a page is not full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    when,
)

from fundgauge.functions.text import is_non_empty, read_double
from fundgauge.operators.membership import bloom_filter_by_keys
from fundgauge.operators.skew import salted_join, split_small_scan_without_shuffle
from fundgauge.session import written
from fundgauge.sources.json_blocks import explode_records, parse_block_fields
from fundgauge.sources.schemas import QUOTE_FIELDS, QUOTE_METRICS, RESPONSE_KEY

# The history service's block name and page size, and the maximum attempts per page.
HISTORY_BLOCK = "history"
PAGE_SIZE = 100
MAX_ATTEMPTS = 3

FETCH_KEY = ("request_key", "fetched_at")

# Bytes of compressed JSON that justify a separate task.
_PAGE_BYTES_PER_TASK = 2**17


def parallelize_page_scan(pages: DataFrame) -> DataFrame:
    """Split a scan of landed responses so that even a single small file is parsed in parallel."""
    return split_small_scan_without_shuffle(pages, _PAGE_BYTES_PER_TASK)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace ``error`` and ``body`` with ``records`` and ``size``; null for a failed response.

    Once the result is stored as Parquet, a job can resolve pagination from ``size`` alone and read
    the records afterwards, so each body is parsed once and never shuffled.
    """
    decoded_df = parse_block_fields(pages, HISTORY_BLOCK, QUOTE_FIELDS)
    return decoded_df.withColumn("size", array_size("records"))


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the key of the latest fetch for each ticker."""
    return pages.groupBy("request_key").agg(F.max("fetched_at").alias("fetched_at"))


def read_fetches(
    pages: DataFrame, wanted: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Decode only the ``wanted`` fetches and return their status and quote rows.

    Status comes from :func:`compute_fetch_status`. Quotes come from complete fetches only and
    include ``request_key`` and the ``keep`` columns of ``wanted``, which is evaluated twice.
    """
    decoded_df = written(decode_pages(bloom_filter_by_keys(pages, wanted, FETCH_KEY)))
    resolved_df = resolve_page_responses(decoded_df)
    status_df = written(
        compute_fetch_status(resolved_df).join(
            wanted.select(*FETCH_KEY, *keep), list(FETCH_KEY)
        )
    )
    to_load_df = decoded_df.join(
        select_responses_to_load(resolved_df, status_df, keep), RESPONSE_KEY
    )
    return status_df, extract_quote_rows(to_load_df, keep=["request_key", *keep])


def exclude_appended_quotes(quotes: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Drop quotes whose ticker and trade date were already appended from the same fetch."""
    join_keys = ["secid", "tradedate", "ingested_at"]
    return quotes.join(
        appended_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def resolve_page_responses(pages: DataFrame) -> DataFrame:
    """Return the ``response_id`` and ``size`` of each page's earliest successful attempt.

    The first page and the page after each full one are included even without a successful response,
    so missing pages appear as nulls. ``pages`` must already have a ``size`` column. Retries and
    duplicates are reduced to one row before the shuffle.
    """
    is_valid_response = (
        f"size IS NOT NULL AND attempt BETWEEN 1 AND {MAX_ATTEMPTS} "
        f"AND page_start >= 0 AND page_start % {PAGE_SIZE} = 0"
    )
    next_offset_sql = (
        f"CASE WHEN size >= {PAGE_SIZE} THEN try_add(answered, {PAGE_SIZE}) END"
    )
    attempt_sql = (
        "CASE WHEN answered = offset THEN struct(attempt, response_id, size) END"
    )
    return (
        pages.withColumn(
            "answered", expr(f"CASE WHEN {is_valid_response} THEN page_start END")
        )
        .withColumn(
            "offset",
            expr(f"explode(array_compact(array(0, answered, {next_offset_sql})))"),
        )
        .groupBy(*FETCH_KEY, "offset")
        .agg(expr(f"min({attempt_sql}) AS answer"))
        .select(*FETCH_KEY, "offset", "answer.response_id", "answer.size")
    )


def compute_fetch_status(resolved_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``last_offset`` and an ``is_complete`` flag.

    A fetch ends at the first page that is not full (complete) or never succeeded (incomplete).
    """
    terminal_pages_df = resolved_df.filter(isnull("size") | (col("size") < PAGE_SIZE))
    return terminal_pages_df.groupBy(*FETCH_KEY).agg(
        F.min("offset").alias("last_offset"),
        min_by(isnotnull("size"), "offset").alias("is_complete"),
    )


def filter_pages_to_fetch_end(
    resolved_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Keep :func:`resolve_page_responses` rows up to each given fetch's ``last_offset``."""
    joined_df = salted_join(resolved_df, status_df, FETCH_KEY, spread_by=["offset"])
    return joined_df.filter("offset <= last_offset")


def summarize_fetches(resolved_df: DataFrame) -> DataFrame:
    """Return each fetch's page and record counts, and the offset at which it failed, if any."""
    failed_page = when(~col("is_complete"), F.max("last_offset"))
    return (
        filter_pages_to_fetch_end(resolved_df, compute_fetch_status(resolved_df))
        .groupBy(*FETCH_KEY, "is_complete")
        .agg(
            count("size").alias("pages_read"),
            coalesce(F.sum("size"), lit(0)).alias("records_read"),
            failed_page.alias("failed_page"),
        )
    )


def select_responses_to_load(
    resolved_df: DataFrame, status_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the response keys and ``keep`` columns for the pages of complete fetches."""
    return filter_pages_to_fetch_end(
        resolved_df, status_df.filter("is_complete")
    ).select(*RESPONSE_KEY, *keep)


def extract_quote_rows(
    pages: DataFrame, secid: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode decoded pages into raw price rows, with the ``keep`` columns appended.

    Records without a trade date are dropped. If given, ``secid`` overrides the ticker on every row;
    otherwise records without one fall back to the requested ticker.
    """
    record_secid = coalesce(nullif("secid", lit("")), "request_key")
    return (
        explode_records(pages)
        .filter(is_non_empty("tradedate"))
        .select(
            (record_secid if secid is None else lit(secid)).alias("secid"),
            "tradedate",
            *QUOTE_METRICS,
            col("fetched_at").alias("ingested_at"),
            *keep,
        )
    )


def cast_metrics_to_double(quotes: DataFrame) -> DataFrame:
    """Cast the six raw quote metrics to double; non-numeric values become null."""
    return quotes.withColumns({name: read_double(name) for name in QUOTE_METRICS})
