"""Data quality checks that report on raw and staged tables without modifying or filtering them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    trim,
)

from fundgauge.functions.text import normalize_ticker, read_money, read_price
from fundgauge.operators.checks import (
    count_failures,
    find_orphan_rows,
    find_duplicate_keys,
)
from fundgauge.plans.staging import (
    FUND_INFO,
    FUND_PRICES,
    MACRO,
    STAGING_SPECS,
    StagingSpec,
)
from fundgauge.sources.warehouse import read_table


def union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding a ``table_name`` column."""
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs)


def run_staging_checks(
    funds: DataFrame, prices: DataFrame, macro: DataFrame
) -> DataFrame:
    """Run the eight key and not-null checks, reading each staged table once."""
    price_columns = ["fund_ticker", "trade_date", "close_price"]
    failures = {
        FUND_INFO.name: count_failures(
            funds, "fund_ticker", ["fund_ticker"], unique=True
        ),
        FUND_PRICES.name: count_failures(
            prices, "fund_ticker", price_columns, parent=funds
        ),
        MACRO.name: count_failures(
            macro, "report_month", ["report_month"], unique=True
        ),
    }
    return union_table_results(failures).withColumn("passed", col("failures") == 0)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and blank (empty or space-only) values in each column."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "" if dtype == "string" else lit(False)).alias(
                "blank_count"
            ),
        )
        for name, dtype in df.dtypes
    )
    counts = df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
    return counts.withColumn("passed", col("null_count") == 0)


def reloaded_keys(spec: StagingSpec, raw_df: DataFrame) -> DataFrame:
    """Return a raw table's duplicate keys with row and load counts, ignoring unparseable keys."""
    load_count = count_distinct("ingested_at").alias("load_count")
    key_text = concat_ws("|", *(col(key).cast("string") for key in spec.keys))
    duplicates = find_duplicate_keys(spec.typed(raw_df), spec.keys, load_count)
    return duplicates.select(key_text.alias("key_text"), "row_count", "load_count")


def find_inconsistent_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Count raw quotes violating each consistency rule per ticker, ignoring unparseable values."""
    quotes = raw_quotes.select(
        normalize_ticker("secid").alias("fund_ticker"),
        *(read_price(name).alias(name) for name in ("open", "high", "low", "close")),
        *(read_money(name).alias(name) for name in ("volume", "value")),
    )
    violations = {
        "high_below_low": "high < low",
        "close_outside": "close > high OR close < low",
        "open_outside": "open > high OR open < low",
        "bad_close": "close <= 0",
        "negative_trade": "volume < 0 OR value < 0",
    }
    return quotes.groupBy("fund_ticker").agg(
        count("*").alias("row_count"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in violations.items()
        ),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in every column of the four raw tables.

    One row per table and column, even for an empty table. Only nulls fail the check.
    """
    table_names = [spec.raw_table for spec in STAGING_SPECS]
    return union_table_results(
        {
            name: count_missing_values(read_table(spark, data_dir, name))
            for name in table_names
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the four raw tables.

    Duplicates are expected in raw tables. If ``row_count`` exceeds ``load_count``, a single load
    contained the key more than once, for example when a fund trades on two boards.
    """
    return union_table_results(
        {
            spec.raw_table: reloaded_keys(
                spec, read_table(spark, data_dir, spec.raw_table)
            )
            for spec in STAGING_SPECS
        }
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged prices with no matching fund record, such as those of delisted funds.

    These are the rows that fail the relationships check in the quality report.
    """
    prices = FUND_PRICES.load(spark, data_dir)
    funds = FUND_INFO.load(spark, data_dir)
    return find_orphan_rows(prices, funds, "fund_ticker")


def quote_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fund's raw quotes with inconsistent open, high, low, close or volume values.

    All raw rows are counted, including superseded ones, because this validates the source feed
    rather than the staged prices. A row may violate several rules.
    """
    return find_inconsistent_quotes(read_table(spark, data_dir, "raw_fund_prices"))
