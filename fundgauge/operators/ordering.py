"""Ranks and running totals within groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
)

from fundgauge.operators.skew import salted_join
from fundgauge.session import checkpoint_dataframe


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    The limit is a literal, so Spark also applies it in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_running_weight(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum as ``weight_before`` and total as ``group_weight``.

    ``order_by`` must be unique within a group. Rows are range-partitioned and summed in parallel;
    only one subtotal per partition is then accumulated across the group. The partitions are
    checkpointed because their sampled boundaries would differ between evaluations.
    """
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotal = col("_total")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            *keys,
            "_range",
            _sum_preceding(subtotal, keys, ["_range"]).alias("_offset"),
            F.sum(subtotal).over(Window.partitionBy(*keys)).alias("group_weight"),
        )
    )
    local_sum = _sum_preceding(weight, [*keys, "_range"], order_by)
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, (col("_offset") + local_sum).alias("weight_before"), "group_weight"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``rank`` by descending ``value_col``, equal for ties, and the group's ``ranked_count``.

    Rows with a null value are not ranked and get nulls. Only distinct values are sorted, so ties
    add no sorting cost. The ``spread_by`` columns salt the join and should vary among tied rows.
    """
    df = checkpoint_dataframe(df)
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranks = with_running_weight(counts, keys, [desc(value_col)], col("count")).select(
        *keys,
        value_col,
        (col("weight_before") + 1).alias("rank"),
        col("group_weight").alias("ranked_count"),
    )
    return salted_join(df, ranks, [*keys, value_col], spread_by, "left")


def _sum_preceding(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))
