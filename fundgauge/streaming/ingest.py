"""Append responses to the raw tables as they land, with exactly-once semantics.

Each response is decoded independently, without waiting for the rest of its fetch and without a
sync plan. Revisions to historical prices therefore take effect, and staging handles deduplication.
There is no watermark, because late responses must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundgauge.jobs.ingest import INDEX_FEED, MACRO_FEED, PRICE_FEED, Feed
from fundgauge.jobs.publish import run_checks, publish_checks, rebuild_monthly
from fundgauge.session import run_concurrently
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources.macro_reports import decode_reports, extract_macro_rows
from fundgauge.sources.paging import (
    decode_pages,
    cast_metrics_to_double,
    extract_quote_rows,
)
from fundgauge.sources.warehouse import Warehouse
from fundgauge.streaming.runner import process_available_batches


def append_landed(
    warehouse: Warehouse,
    feed: Feed,
    decode: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None = None,
) -> None:
    """Decode a feed's new responses and append the rows to its raw table."""
    decoded_df = decode(warehouse.read_stream(feed.source, files_per_batch))
    process_available_batches(
        warehouse, feed.source, decoded_df, warehouse.table(feed.target).append
    )


def stream_ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append records from newly landed price responses and return all rows appended so far.

    Pages are not buffered until their fetch is complete, so latency is lower than with
    ``ingest_fund_prices``, but the price history may have gaps.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    append_landed(warehouse, PRICE_FEED, _parse_quotes, files_per_batch)
    return cast_metrics_to_double(
        warehouse.table(PRICE_FEED.target).without_seed().read()
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_ticker: str = INDEX_TICKER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest only the new price, index and macro responses, then republish the monthly table.

    No sync plan limits the date range, so revisions to historical prices take effect. A run with
    no new data appends nothing. Every run ends by writing data quality check results to
    ``quality_report``.
    """
    return _refresh_monthly_table(
        Warehouse.for_job(spark, data_dir, output_dir), index_ticker, files_per_batch
    )


def incremental_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_ticker: str = INDEX_TICKER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh as ``incremental_refresh`` does and compare data quality against the baseline.

    Returns one row per check, with its failure count now and before the first response was
    ingested.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    _refresh_monthly_table(warehouse, index_ticker, files_per_batch)
    return warehouse.read("incremental_checks")


def _refresh_monthly_table(
    warehouse: Warehouse, index_ticker: str, files_per_batch: int | None
) -> DataFrame:
    join_keys = ["table_name", "column_name", "check_name"]
    baseline_table = warehouse.table("checks_at_start")
    if not baseline_table.exists():
        checks_df = run_checks(warehouse)
        baseline_table.replace(
            checks_df.selectExpr(*join_keys, "failures AS failures_at_start")
        )

    feeds = (
        (PRICE_FEED, _parse_quotes),
        (INDEX_FEED, partial(_parse_quotes, secid=index_ticker)),
        (
            MACRO_FEED,
            lambda responses_df: extract_macro_rows(decode_reports(responses_df)),
        ),
    )
    ingest_tasks = (
        partial(append_landed, warehouse, *feed, files_per_batch) for feed in feeds
    )
    run_concurrently(warehouse.spark, *ingest_tasks)
    monthly_df = rebuild_monthly(warehouse, index_ticker)
    comparison_df = baseline_table.read().join(publish_checks(warehouse), join_keys)
    warehouse.table("incremental_checks").replace(comparison_df)
    return monthly_df


def _parse_quotes(pages: DataFrame, secid: str | None = None) -> DataFrame:
    return extract_quote_rows(decode_pages(pages), secid)
