"""What was known when. Raw tables keep every load, so any earlier state can be rebuilt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from fundgauge.functions.dates import utc_midnight
from fundgauge.operators.changes import detect_value_changes
from fundgauge.operators.latest import repartition_candidates, latest_per_key
from fundgauge.plans.monthly import (
    MONTH_KEY,
    build_monthly_market,
    month_ends,
    compute_performance,
)
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES, MACRO, StagingSpec
from fundgauge.settings import AUDIT_DAYS, INDEX_TICKER

_RESTATABLE_COLUMNS = ("nominal_return", "index_return", "real_return")

# The known_at that stands for everything loaded so far.
_CURRENT_SNAPSHOT_DATE = date.max


def build_version_history(staging: StagingSpec, typed: DataFrame) -> DataFrame:
    """Every version of the staged rows that have had several, with the time it was current.

    A load counts with the row that staging would pick from it, and opens a version only if that
    changes the figures.
    """
    keys = staging.keys
    figures = struct(*(name for name in staging.columns if name not in keys))
    picks = latest_per_key(
        typed, [*keys, "ingested_at"], staging.tie_break, "is_usable"
    )
    loads = picks.select(
        *keys, col("ingested_at").alias("valid_from"), figures.alias("figures")
    )
    return (
        detect_value_changes(loads, keys, "valid_from", "figures")
        .filter("change_no > 1 OR until IS NOT NULL")
        .selectExpr(
            *keys,
            "int(change_no) AS version_no",
            "figures.*",
            "valid_from",
            "until AS valid_to",
        )
    )


def build_as_of_snapshots(
    staging: StagingSpec, typed: DataFrame, days: Sequence[date]
) -> DataFrame:
    """The staged table as it stood at the start of each UTC day in ``known_at``, and at present.

    Raw rows are shuffled once, by their first key, and one aggregate picks the winners of all the
    days. A hot key is reduced beforehand, to one winner among the loads between each two days.
    """
    is_known = {day: col("ingested_at") < utc_midnight(day) for day in sorted(days)}
    first_known = coalesce(
        *(when(known, lit(day)) for day, known in is_known.items()),
        lit(_CURRENT_SNAPSHOT_DATE),
    )
    contenders = repartition_candidates(
        typed.withColumn("first_known", first_known),
        [*staging.keys, "first_known"],
        staging.precedence,
        "is_usable",
    )

    def row_at(day: date) -> Column:
        return struct(lit(day).alias("known_at"), *staging.precedence)

    earlier = {
        f"winner_{number}": F.max(when(col("is_usable") & known, row_at(day)))
        for number, (day, known) in enumerate(is_known.items())
    }
    winners = latest_per_key(
        contenders, staging.keys, staging.precedence, "is_usable", **earlier
    )
    by_day = winners.select(
        *staging.keys, inline(array(*earlier, row_at(_CURRENT_SNAPSHOT_DATE)))
    )
    return by_day.filter(isnotnull("known_at"))


def mark_restated(snapshots: DataFrame) -> DataFrame:
    """The earlier monthly tables, with ``restated`` where a return they showed is no longer so."""
    present = F.max(
        when(col("known_at") == _CURRENT_SNAPSHOT_DATE, struct(*_RESTATABLE_COLUMNS))
    )
    changes = (
        isnotnull(name) & ~col(name).eqNullSafe(col(f"present.{name}"))
        for name in _RESTATABLE_COLUMNS
    )
    return (
        snapshots.withColumn("present", present.over(Window.partitionBy(*MONTH_KEY)))
        .filter(col("known_at") != _CURRENT_SNAPSHOT_DATE)
        .select(*snapshots.columns, reduce(or_, changes).alias("restated"))
    )


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each revised daily price with the span in which it was current.

    One row per fund, day and version; ``valid_to`` is null for the one in force. A reload of the
    same figures is no new version, but a return to earlier ones is.
    """
    return build_version_history(FUND_PRICES, FUND_PRICES.load_typed(spark, data_dir))


def macro_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each month's revised rates, which restate all funds' real returns."""
    return build_version_history(MACRO, MACRO.load_typed(spark, data_dir))


def mart_as_known_at(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = AUDIT_DAYS,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Rebuild the monthly table as it stood on earlier days and mark the returns restated since.

    One row per day in ``days``, fund and month, from the loads before that day began in UTC. This
    tells what users were shown then. A figure that was merely missing is not restated.
    """
    prices, index, macro = (
        build_as_of_snapshots(staging, staging.load_typed(spark, data_dir), days)
        for staging in (FUND_PRICES, INDEX_PRICES, MACRO)
    )
    market = build_monthly_market(index, macro, index_ticker, per=["known_at"])
    ends = month_ends(prices, ["known_at", "fund_ticker"])
    return mark_restated(compute_performance(ends, market, per=["known_at"]))
