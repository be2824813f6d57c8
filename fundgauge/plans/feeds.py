"""Feed reports covering response health, sync planning and reconciliation with stored prices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from fundgauge.functions.dates import utc_date
from fundgauge.functions.text import normalize_ticker, read_date
from fundgauge.plans.quality import union_table_results
from fundgauge.plans.staging import FUND_PRICES
from fundgauge.session import written
from fundgauge.settings import AS_OF, BACKFILL_START
from fundgauge.sources import paging
from fundgauge.sources.json_blocks import extract_block_records, with_record_count
from fundgauge.sources.listings import SECURITIES_BLOCK
from fundgauge.sources.macro_reports import decode_reports
from fundgauge.sources.schemas import QUOTE_FIELDS, RESPONSE_KEY
from fundgauge.sources.warehouse import read_table

# Feed start dates are tracked per ticker hash bucket (one bucket ID and date each), which bounds
# the broadcast size regardless of the number of funds.
_TICKER_BUCKETS = 2**18


def get_registered_tickers(raw_info: DataFrame) -> DataFrame:
    """Return the distinct tickers in the raw registry without validating the other fields."""
    return (
        raw_info.select(normalize_ticker("secid").alias("fund_ticker"))
        .dropna()
        .distinct()
    )


def get_last_stored_dates(raw_prices: DataFrame) -> DataFrame:
    """Return each ticker's latest stored trade date as ``last_day``.

    Dates without a usable close price are included, since they have already been fetched.
    """
    return raw_prices.groupBy(normalize_ticker("secid").alias("fund_ticker")).agg(
        F.max(read_date("tradedate")).alias("last_day")
    )


def plan_sync(
    raw_info: DataFrame, last_stored_dates: DataFrame, today: date, backfill_start: date
) -> DataFrame:
    """Compute the date range to fetch for each registered fund.

    The range starts after the date from :func:`get_last_stored_dates` and ends yesterday.
    ``sync_mode`` is ``backfill`` if nothing is stored, ``up_to_date`` if today is already stored,
    and ``incremental`` otherwise. ``needs_request`` is true if the range is non-empty.
    """
    from_date = coalesce(date_add("last_day", 1), lit(backfill_start))
    till_date = lit(today - timedelta(days=1))
    sync_mode = (
        when(isnull("last_day"), "backfill")
        .when(from_date > lit(today), "up_to_date")
        .otherwise("incremental")
    )
    funds = get_registered_tickers(raw_info).join(
        last_stored_dates, "fund_ticker", "left"
    )
    return funds.select(
        "fund_ticker",
        "last_day",
        sync_mode.alias("sync_mode"),
        from_date.alias("from_date"),
        till_date.alias("till_date"),
        (from_date <= till_date).alias("needs_request"),
    )


def filter_since_feed_start(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Keep each fund's stored prices on or after its first date in the feed.

    Tickers in the same hash bucket share its earliest start date, so extra rows may be retained.
    """
    ticker = col("fund_ticker")
    trade_date = col("trade_date")
    start_dates = feed.groupBy(_hash_bucket(ticker).alias("bucket")).agg(
        F.min(trade_date).alias("first_day")
    )
    is_in_range = (col("bucket") == _hash_bucket(ticker.outer())) & (
        col("first_day") <= trade_date.outer()
    )
    # Unlike a semi-join, a filter is pushed down below the shuffle that stages the stored prices.
    return stored.filter(broadcast(start_dates).filter(is_in_range).exists())


def diff_feed_against_stored(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return staged feed prices that are missing from or differ from the stored prices.

    Only dates up to each fund's last stored date are reported. A single shuffle by fund matches
    the dates and finds the last stored one; joins would read the stored prices twice. Stored rows
    before the feed's start date cannot match or reveal a later gap, so they are filtered at read
    time.
    """
    feed = written(feed)
    stored = filter_since_feed_start(stored, feed)
    metrics = struct("close_price", "volume_rub")
    combined = stored.select(*FUND_PRICES.keys, metrics.alias("stored")).unionByName(
        feed.select(*FUND_PRICES.keys, metrics.alias("feed")), allowMissingColumns=True
    )
    stored_date = when(isnotnull("stored"), col("trade_date"))
    return (
        combined.repartition("fund_ticker")
        .groupBy(*FUND_PRICES.keys)
        .agg(F.max("stored").alias("stored"), F.max("feed").alias("feed"))
        .withColumn(
            "last_day", F.max(stored_date).over(Window.partitionBy("fund_ticker"))
        )
        .filter(
            "feed IS NOT NULL AND trade_date <= last_day AND feed IS DISTINCT FROM stored"
        )
        .select(
            *FUND_PRICES.keys,
            when(isnull("stored"), "missing").otherwise("revised").alias("finding"),
            col("stored.close_price").alias("stored_close"),
            col("feed.close_price").alias("feed_close"),
            col("stored.volume_rub").alias("stored_volume_rub"),
            col("feed.volume_rub").alias("feed_volume_rub"),
        )
    )


def count_responses_by_day(responses: DataFrame) -> DataFrame:
    """Count response outcomes and records per UTC day. A null ``size`` marks a failed response."""
    record_count = col("size")
    return responses.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        count("*").alias("responses"),
        count_if(record_count.isNull()).alias("failed_responses"),
        count_if(record_count == 0).alias("empty_responses"),
        coalesce(F.sum(record_count), lit(0)).alias("record_count"),
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's failed and empty responses by day to detect service degradation.

    One row per feed and UTC fetch date, with the number of records received.
    """
    blocks = {
        "registry_responses": SECURITIES_BLOCK,
        "price_pages": paging.HISTORY_BLOCK,
        "index_pages": paging.HISTORY_BLOCK,
    }
    feeds = {
        name: with_record_count(read_table(spark, data_dir, name), block)
        for name, block in blocks.items()
    }
    reports = decode_reports(read_table(spark, data_dir, "macro_responses"))
    accepted_record_count = when(isnull("rejection"), array_size("records"))
    feeds["macro_responses"] = reports.withColumn("size", accepted_record_count)
    return union_table_results(
        {name: count_responses_by_day(responses) for name, responses in feeds.items()}
    )


def json_block_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the landed price responses, with metrics cast to double.

    One row per response and record, unfiltered and in source order, for tracing a stored price
    back to the original response. Failed responses produce no rows.
    """
    pages = read_table(spark, data_dir, "price_pages").select(
        "response_id", "error", "body"
    )
    return paging.cast_metrics_to_double(
        extract_block_records(pages, paging.HISTORY_BLOCK, QUOTE_FIELDS)
    )


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated price fetch completed, accounting for retries.

    One row per fetch. Only complete fetches are loaded; ``failed_page`` is the offset at which an
    incomplete fetch stopped.
    """
    pages = with_record_count(
        read_table(spark, data_dir, "price_pages"), paging.HISTORY_BLOCK
    )
    return paging.summarize_fetches(written(paging.resolve_page_responses(pages)))


def sync_plan(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
) -> DataFrame:
    """Return each registered fund's last stored date and the date range still to fetch.

    One row per fund. This is a read-only preview of what the next fetch will request.
    """
    raw_info = read_table(spark, data_dir, "raw_fund_info")
    raw_prices = read_table(spark, data_dir, "raw_fund_prices")
    return plan_sync(raw_info, get_last_stored_dates(raw_prices), today, backfill_start)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revised or late-arriving historical prices that an incremental sync would not refetch.

    One row per fund and date where the stored price is missing or differs from the feed. Run
    ``ingest_fund_prices`` to load them.
    """
    raw_pages = read_table(spark, data_dir, "price_pages")
    pages = written(paging.decode_pages(paging.parallelize_page_scan(raw_pages)))
    responses = paging.resolve_page_responses(pages)
    to_load = written(
        paging.select_responses_to_load(
            responses, paging.compute_fetch_status(responses)
        )
    )
    quotes = paging.extract_quote_rows(pages.join(to_load, RESPONSE_KEY, "left_semi"))
    return diff_feed_against_stored(
        FUND_PRICES.load(spark, data_dir), FUND_PRICES.stage(quotes)
    )


def _hash_bucket(ticker: Column) -> Column:
    return pmod(F.hash(ticker), _TICKER_BUCKETS)
