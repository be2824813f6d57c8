"""Table maintenance jobs. None of them modifies or deletes its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline, struct

from fundgauge.functions.text import normalize_ticker, read_date
from fundgauge.operators.latest import latest_per_key
from fundgauge.operators.skew import aggregate_in_chunks, repartition_small_scan
from fundgauge.plans.quality import union_table_results
from fundgauge.plans.staging import FUND_PRICES, STAGING_SPECS, raw_select_exprs
from fundgauge.session import run_concurrently
from fundgauge.sources import folders
from fundgauge.sources.bookmarks import Bookmark
from fundgauge.sources.warehouse import Warehouse


def compacted_prices(raw: DataFrame) -> DataFrame:
    """Deduplicate raw prices to one unmodified row per ticker and parseable trade date.

    Keeps the row that staging would select, or the latest row if none is usable. A date without a
    usable price retains a row so that the sync does not fetch it again.
    """
    typed_df = FUND_PRICES.typed(raw).withColumn(
        "raw", struct(*map(expr, raw_select_exprs(raw)))
    )
    precedence = ["is_usable", *FUND_PRICES.precedence, "raw"]
    deduped_df = latest_per_key(
        typed_df, FUND_PRICES.keys, precedence, "trade_date IS NOT NULL"
    )
    return deduped_df.select("raw.*")


def cast_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that staging cannot parse, and count each malformed value.

    Staging only counts these rows, so this report is where feed format changes surface. Full rows
    are written to ``unreadable_rows``; the result has one row per table, column and value.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    rejected_df = union_table_results(
        {
            spec.raw_table: spec.set_aside(warehouse.read(spec.raw_table))
            for spec in STAGING_SPECS
        }
    )
    return (
        warehouse.table("unreadable_rows")
        .replace(rejected_df)
        .select("table_name", inline("faults"))
        .groupBy("table_name", "column_name", "bad_text")
        .agg(count("*").alias("row_count"))
    )


def compact_raw_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact raw prices to one row per fund and date; return per-fund row counts by outcome.

    Staging then reads the compacted table instead of the files it covers, with the same result.
    Those files are retained for the revision reports. Rows without a parseable date are quarantined.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    bookmark = Bookmark(warehouse, FUND_PRICES.raw_table, FUND_PRICES.compacted_table)
    raw = warehouse.read(FUND_PRICES.raw_table)
    undated_df = raw.filter(read_date("tradedate").isNull())
    dedup_keys = [normalize_ticker("secid"), read_date("tradedate")]
    compacted_df = aggregate_in_chunks(
        repartition_small_scan(raw), dedup_keys, compacted_prices
    )
    retained_df, quarantined_df = run_concurrently(
        spark,
        lambda: warehouse.table(FUND_PRICES.compacted_table).replace(compacted_df),
        lambda: warehouse.table("undated_fund_prices").replace(undated_df),
    )
    bookmark.advance()
    dfs_by_metric = {
        "rows_before": raw,
        "rows_kept": retained_df,
        "rows_quarantined": quarantined_df,
    }
    return (
        union_table_results(
            {metric: df.select("secid") for metric, df in dfs_by_metric.items()}
        )
        .groupBy(normalize_ticker("secid").alias("fund_ticker"))
        .agg(
            *(
                count_if(col("table_name") == metric).alias(metric)
                for metric in dfs_by_metric
            )
        )
        .withColumn(
            "rows_superseded", expr("rows_before - rows_kept - rows_quarantined")
        )
    )


def obsolete_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List folders of superseded or incomplete writes, safe to delete while no job is running."""
    warehouse = Warehouse.at(spark, data_dir)
    table_names = (
        name
        for name in folders.list_names(spark, data_dir)
        if not name.endswith(".parquet")
    )
    paths = [
        (path,)
        for name in table_names
        for path in warehouse.table(name).obsolete_folders()
    ]
    return spark.createDataFrame(paths, "path string")
