"""Load landed responses into the raw tables.

Each load is one atomic commit, so no fetch or report is ever partially written. A load first
records its pending responses in a ``loaded_`` manifest table, under the same tag as its commit.
Manifest entries only take effect once that commit exists, so every response is loaded exactly once
wherever a run is interrupted. Anything that cannot be loaded is recorded in a ``failed_`` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from fundgauge.jobs.journal import record_step
from fundgauge.operators.membership import bloom_filter_by_keys
from fundgauge.operators.skew import salted_join
from fundgauge.session import checkpoint_dataframe, run_concurrently, written
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources import paging
from fundgauge.sources.listings import FUND_KEYWORDS, extract_fund_rows
from fundgauge.sources.macro_reports import decode_reports, extract_macro_rows
from fundgauge.sources.schemas import RESPONSE_KEY
from fundgauge.sources.warehouse import Warehouse

# Number of recent listings to try first. Older ones are decoded only if these contain no funds.
RECENT_LISTINGS = 3


@dataclass(frozen=True)
class Feed:
    """A feed's landing table, raw table and the key columns identifying an atomic load unit."""

    source: str
    target: str
    unit: tuple[str, ...]


PRICE_FEED = Feed("price_pages", "raw_fund_prices", paging.FETCH_KEY)
INDEX_FEED = Feed("index_pages", "raw_index_prices", paging.FETCH_KEY)
MACRO_FEED = Feed("macro_responses", "raw_macro", tuple(RESPONSE_KEY))


@dataclass(frozen=True)
class LoadResult:
    """A load's appended rows and failed fetches or responses, both read back from storage."""

    rows: DataFrame
    rows_written: int
    failures: DataFrame
    failure_count: int


def load_registry(warehouse: Warehouse, keywords: Sequence[str] = FUND_KEYWORDS) -> int:
    """Overwrite the registry with the latest listing that contains funds; return the row count.

    If no listing contains a fund, leave the registry unchanged and return 0.
    """
    funds = _get_latest_funds(warehouse.read("registry_responses"), keywords)
    rows_written = (
        0 if funds is None else warehouse.table("raw_fund_info").replace(funds).count()
    )
    record_step(
        warehouse, "load", "raw_fund_info", funds is None, rows_written=rows_written
    )
    return rows_written


def load_quotes(
    warehouse: Warehouse, feed: Feed, secid: str | None = None
) -> LoadResult:
    """Append the records of every new, complete fetch of a paginated feed to its raw table."""
    pages = _decode_new_responses(warehouse, feed, paging.decode_pages)
    page_responses = paging.resolve_page_responses(pages)
    fetches = paging.compute_fetch_status(page_responses)
    return _load_feed(
        warehouse,
        feed,
        wanted=paging.select_responses_to_load(
            page_responses, fetches, keep=["request_key"]
        ),
        decode=lambda keys: paging.extract_quote_rows(
            pages.join(keys, RESPONSE_KEY, "semi"), secid
        ),
        failures=fetches.filter("NOT is_complete").selectExpr(
            *paging.FETCH_KEY, "last_offset AS failed_page"
        ),
    )


def load_macro(warehouse: Warehouse) -> LoadResult:
    """Append the records of every new, valid macro report to the raw macro table.

    A valid report that yields no rows, or fewer than it appears to contain, is recorded in
    ``doubtful_macro_responses``. This happens first because loaded reports are never reprocessed.
    """
    reports = _decode_new_responses(warehouse, MACRO_FEED, decode_reports)
    flagged = reports.filter("warning IS NOT NULL").select(*RESPONSE_KEY, "warning")
    if count := flagged.count():
        warehouse.table("doubtful_macro_responses").append(flagged)
        record_step(
            warehouse, "warn", "doubtful_macro_responses", True, responses=count
        )
    return _load_feed(
        warehouse,
        MACRO_FEED,
        wanted=reports.filter("rejection IS NULL").select(RESPONSE_KEY),
        decode=lambda _: extract_macro_rows(reports),
        failures=reports.filter("rejection IS NOT NULL").select(
            *RESPONSE_KEY, "rejection"
        ),
    )


def ingest_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the registry with the funds in the latest usable listing; return it as stored.

    The registry is a snapshot, so it never mixes listings. A listing with no funds is skipped, as
    it more likely indicates a broken feed than an empty market.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    load_registry(warehouse)
    return warehouse.read("raw_fund_info")


def ingest_fund_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every complete fetch of fund prices to the raw table; return the appended rows.

    A fetch with a missing page is skipped, as a partial history would look like a trading gap.
    Records are stored as strings without deduplication; only the returned rows are cast to numbers.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    return paging.cast_metrics_to_double(load_quotes(warehouse, PRICE_FEED).rows)


def ingest_index_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Append every complete fetch of the index to the raw table; return the appended rows.

    Each row is stored under ``index_ticker``, regardless of the ticker the service returns.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    return paging.cast_metrics_to_double(
        load_quotes(warehouse, INDEX_FEED, index_ticker).rows
    )


def ingest_macro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the inflation and key rate XML reports to the raw table; return the new rows.

    A malformed report, or one with a period that is not ``month.year``, is rejected in full without
    affecting the others. One with no records, or with records in an unexpected namespace, logs a
    warning in the journal. Rates are stored as strings and validated in staging.
    """
    return load_macro(Warehouse.for_job(spark, data_dir, output_dir)).rows


def _get_latest_funds(
    responses: DataFrame, keywords: Sequence[str]
) -> DataFrame | None:
    listed_at = unix_micros("fetched_at").alias("listed_at")
    fetch_times = responses.select(listed_at).distinct().orderBy(desc("listed_at"))
    recent_times = fetch_times.take(RECENT_LISTINGS)
    is_recent = col("fetched_at") >= timestamp_micros(
        lit(recent_times[-1][0] if recent_times else 0)
    )
    for predicate in (is_recent, ~is_recent):
        funds = checkpoint_dataframe(
            extract_fund_rows(responses.filter(predicate), keywords)
        )
        if not funds.isEmpty():
            return funds.filter(
                col("ingested_at") == funds.agg(F.max("ingested_at")).scalar()
            )
    return None


def _decode_new_responses(
    warehouse: Warehouse, feed: Feed, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode and materialize the responses whose load unit has not been committed yet.

    Responses are selected by key alone to avoid shuffling their bodies.
    """
    responses = warehouse.read(feed.source)
    bodies = paging.parallelize_page_scan(responses)
    manifest = warehouse.table(f"loaded_{feed.source}")
    committed_tags = set(manifest.tags()).intersection(
        warehouse.table(feed.target).tags()
    )
    if not committed_tags:
        return written(decode(bodies))
    loaded_units = manifest.read_tagged(committed_tags).select(*feed.unit).distinct()
    keys = responses.drop("error", "body")
    new_keys = salted_join(
        keys, loaded_units, feed.unit, spread_by=["response_id"], how="left_anti"
    )
    new_keys = written(new_keys.select(RESPONSE_KEY))
    decoded = written(decode(bloom_filter_by_keys(bodies, new_keys, RESPONSE_KEY)))
    return decoded.join(new_keys, RESPONSE_KEY, "semi")


def _load_feed(
    warehouse: Warehouse,
    feed: Feed,
    wanted: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    failures: DataFrame,
) -> LoadResult:
    def append_rows() -> tuple[DataFrame, int]:
        target = warehouse.table(feed.target)
        manifest = warehouse.table(f"loaded_{feed.source}")
        if manifest.exists() and wanted.isEmpty():
            return target.read().limit(0), 0
        tag = uuid.uuid4().hex
        appended = target.append(decode(manifest.append(wanted, tag)), tag)
        return appended, appended.count()

    def write_failures() -> tuple[DataFrame, int]:
        stored_failures = warehouse.table(f"failed_{feed.source}").replace(failures)
        return stored_failures, stored_failures.count()

    appended, failed = run_concurrently(warehouse.spark, append_rows, write_failures)
    result = LoadResult(*appended, *failed)
    record_step(
        warehouse,
        "load",
        feed.target,
        needs_attention=result.failure_count > 0,
        rows_written=result.rows_written,
        failed_fetches=result.failure_count,
    )
    return result
