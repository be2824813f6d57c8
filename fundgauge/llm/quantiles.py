"""Exact weighted quantiles per group, without sorting or shuffling the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fundgauge.session import written

# Each pass narrows a group's key range by at least this factor, so six resolve any 64-bit key.
_BUCKETS = 4096

# Approximate number of groups per task when selecting buckets (up to about a million rows).
_GROUPS_PER_TASK = 256


def weighted_quantiles(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the smallest key in each group at which the cumulative weight reaches a target.

    ``df`` has ``group``, a non-negative long ``key`` and ``weight``; it is scanned once per pass.
    ``targets`` has ``group``, a positive ``target`` no greater than the group's total weight, and
    the key bounds ``low`` and ``high``. Returns ``group``, the quantile key ``cut``, the ``weight``
    at that key, and how much of that weight is ``needed`` to reach the target.

    Each pass builds an equal-width weight histogram per group, mostly by map-side aggregation, and
    keeps the bucket containing the target. Group sizes can therefore be arbitrarily skewed.
    """
    ranges = written(
        targets.select("group", "low", "high", col("target").alias("needed"))
    )
    num_partitions = ranges.count() // _GROUPS_PER_TASK + 1
    bucket = expr(f"(key - low) div ((high - low) div {_BUCKETS} + 1)")
    # Grouping by a single struct stops the aggregation from reusing the join's partitioning, so AQE
    # can still split a skewed group when there are too many groups to broadcast.
    grouping_key = struct("group", "needed", bucket).alias("cell")
    weight_before = F.sum("weight").over(
        Window.partitionBy("group").orderBy("low")
    ) - col("weight")
    while True:
        ranges = written(
            df.select("group", "key", "weight")
            .join(ranges.drop("weight"), "group")
            .filter("key BETWEEN low AND high")
            .groupBy(grouping_key)
            .agg(
                *map(
                    expr,
                    ["min(key) AS low", "max(key) AS high", "sum(weight) AS weight"],
                )
            )
            .select("cell.group", "low", "high", "weight", "cell.needed")
            .withColumn("needed", col("needed") - weight_before)
            .filter("needed > 0 AND needed <= weight")
            .coalesce(num_partitions)
        )
        if ranges.filter("low < high").isEmpty():
            return ranges.select("group", col("low").alias("cut"), "weight", "needed")
