"""Data quality checks. Each returns its violations and passes if there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(isnull(column))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and any extra ``aggregates``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *aggregates)
        .filter("row_count > 1")
        .dropna(subset=list(keys))
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``child`` whose non-null ``key`` is missing from ``parent``."""
    return child.filter(isnotnull(key)).join(parent.select(key), key, "left_anti")


def count_failures(
    df: DataFrame,
    key: str,
    not_null: Sequence[str] = (),
    unique: bool = False,
    parent: DataFrame | None = None,
) -> DataFrame:
    """Count not-null, uniqueness and referential integrity violations in one pass over ``df``.

    The ``unique`` and ``parent`` checks apply to ``key``. Returns ``column_name``, ``check_name``
    and ``failures``, one row per check even for an empty table.
    """
    per_key = df.groupBy(key).agg(
        count("*").alias("_rows"),
        *(count_if(isnull(column)).alias(f"_null_{column}") for column in not_null),
    )
    has_key = isnotnull(key)
    checks = [(column, "not_null", col(f"_null_{column}")) for column in not_null]
    if unique:
        checks.append((key, "unique", (has_key & (col("_rows") > 1)).cast("bigint")))
    if parent is not None:
        parent_keys = parent.select(key).distinct().withColumn("_known", lit(True))
        per_key = per_key.join(parent_keys, key, "left")
        checks.append(
            (key, "relationships", when(has_key & isnull("_known"), col("_rows")))
        )
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            coalesce(F.sum(failures), lit(0)).alias("failures"),
        )
        for column, check, failures in checks
    ]
    return per_key.agg(array(*results).alias("_outcomes")).select(inline("_outcomes"))
