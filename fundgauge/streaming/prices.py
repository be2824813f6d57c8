"""Incrementally update tables from a stream of raw fund prices.

Rows may arrive or be revised years late, which rules out watermarks. State is therefore kept in
the output tables rather than a state store, and each micro-batch is aggregated before the merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from fundgauge.functions.dates import utc_date
from fundgauge.functions.returns import simple_return
from fundgauge.jobs.merge import merge_monthly
from fundgauge.operators.ordering import top_n_per_group
from fundgauge.plans.monthly import MONTHLY_TABLE, load_market, source_tag
from fundgauge.plans.staging import FUND_INFO, FUND_PRICES
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources.warehouse import Warehouse
from fundgauge.streaming.runner import process_available_batches

# A row loaded more than this many days after its trade date is late.
LATE_AFTER_DAYS = 7


def get_changed_quotes(typed_batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the quote table rows that a batch inserts or updates.

    ``last_days`` holds the deduplicated records for a fund's two latest trade dates. Earlier dates
    are never needed again, because prices are never deleted.
    """
    quote_struct = struct("trade_date", *FUND_PRICES.precedence)
    latest_df = top_n_per_group(
        FUND_PRICES.winners(typed_batch_df), ["fund_ticker"], [desc("trade_date")], 2
    )
    candidates_df = (
        latest_df.groupBy("fund_ticker")
        .agg(collect_list(quote_struct).alias("arrived"))
        .join(
            existing_df.select("fund_ticker", col("last_days").alias("kept")),
            "fund_ticker",
            "left",
        )
        .withColumn("days", concat("arrived", coalesce("kept", array())))
        .withColumn("last", array_max("days"))
    )
    earlier_quotes = F.filter(
        "days", lambda quote: quote["trade_date"] < col("last.trade_date")
    )
    return (
        candidates_df.withColumn("prev", array_max(earlier_quotes))
        .withColumn("last_days", array_compact(array("last", "prev")))
        .filter(~col("last_days").eqNullSafe(col("kept")))
        .select(
            "fund_ticker",
            "last.trade_date",
            "last.close_price",
            col("prev.trade_date").alias("prev_date"),
            col("prev.close_price").alias("prev_close"),
            simple_return("last.close_price", "prev.close_price").alias("day_return"),
            "last_days",
        )
    )


def update_load_counts(
    typed_batch_df: DataFrame, funds_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Add a batch's row and data quality counts to the running totals for each load day."""
    load_day = utc_date("ingested_at")
    per_fund_df = typed_batch_df.groupBy(load_day.alias("load_day"), "fund_ticker").agg(
        count("*").alias("row_count"),
        count_if(~col("is_usable") & ~col("is_unreadable")).alias("null_closes"),
        count_if("is_unreadable").alias("unreadable_rows"),
        count_if(datediff(load_day, "trade_date") > LATE_AFTER_DAYS).alias("late_rows"),
    )
    registered_df = funds_df.select("fund_ticker", lit(True).alias("is_registered"))
    unregistered_count = when(col("is_registered"), 0).otherwise(col("row_count"))
    counts_df = per_fund_df.join(registered_df, "fund_ticker", "left").withColumn(
        "unregistered_rows", unregistered_count
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in totals_df.columns if name != "load_day"
    )
    return (
        counts_df.select(*totals_df.columns)
        .unionByName(totals_df)
        .groupBy("load_day")
        .agg(*sum_exprs)
    )


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each fund's latest close and its return since the previous close.

    Returns one row per fund. Recency is determined by trade date, so a historical backfill never
    replaces a quote with an older one.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    quotes_table = warehouse.table("latest_quotes")
    process_available_batches(
        warehouse,
        "latest_quotes",
        _read_typed_price_stream(warehouse, files_per_batch),
        lambda batch_df, _: quotes_table.upsert(
            get_changed_quotes(batch_df, quotes_table.read())
        ),
    )
    return quotes_table.read().drop("last_days")


def stream_monthly_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_ticker: str = INDEX_TICKER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the monthly table, applying late and revised prices of any age.

    Each batch upserts the affected fund months, after which the table matches a full rebuild.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    table = warehouse.table(MONTHLY_TABLE)
    tag_prefix = source_tag(warehouse, index_ticker)
    market_df = checkpoint_dataframe(load_market(warehouse, index_ticker))
    initial_version = table.version()
    process_available_batches(
        warehouse,
        MONTHLY_TABLE,
        _read_typed_price_stream(warehouse, files_per_batch),
        lambda batch_df, _: merge_monthly(warehouse, batch_df, market_df),
    )
    if table.version() != initial_version:
        # Mark the table as ready for reports only after the last batch, once it covers all raw rows.
        table.upsert(table.read().limit(0), tag_prefix + uuid.uuid4().hex)
    return table.read()


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of null-close, unparseable, late and unregistered price rows.

    Returns one row per UTC load day, to help detect a bad load while it is still in progress. A
    row is late if it is loaded more than a week after its trade date.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    funds_df = checkpoint_dataframe(FUND_INFO.read(warehouse).select("fund_ticker"))
    counts_table = warehouse.table("load_counts")
    process_available_batches(
        warehouse,
        "load_counts",
        _read_typed_price_stream(warehouse, files_per_batch),
        lambda batch_df, tag: counts_table.replace(
            update_load_counts(batch_df, funds_df, counts_table.read()), tag
        ),
    )
    return counts_table.read()


def _read_typed_price_stream(
    warehouse: Warehouse, files_per_batch: int | None
) -> DataFrame:
    """Stream typed prices, pruning columns here because a batch handler cannot push that down."""
    typed_df = FUND_PRICES.typed(
        warehouse.read_stream(FUND_PRICES.raw_table, files_per_batch)
    )
    return typed_df.select(
        *FUND_PRICES.keys, *FUND_PRICES.precedence, "is_usable", "is_unreadable"
    )
