"""Deduplicate to the latest row per key and classify changes against stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, struct, when, xxhash64

from fundgauge.operators.skew import hot_key_filter


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    eligible: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key, compared in order, nulls lowest.

    Returns the ``keys`` and ``order_by`` columns plus any named ``aggregates``. Uses an aggregate
    rather than a window, so each task shuffles one row per key regardless of how many times the
    key was reloaded.

    Only rows matching the SQL predicate ``eligible`` can be selected. Filtering first gives the
    same result, but Spark would push the predicate below the projection and parse each text twice.
    """
    # Spark uses a sort aggregate for the max of a struct. A leading hash resolves nearly every
    # composite key comparison on the eight-byte sort prefix, which halves the cost of the sort.
    hash_prefix = [xxhash64(*keys)] if len(keys) > 1 else []
    latest = df.groupBy(*hash_prefix, *keys).agg(
        expr(
            f"max(CASE WHEN {eligible} THEN struct({', '.join(order_by)}) END) AS _winner"
        ),
        expr(f"bool_or({eligible}) AS _has_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.filter("_has_winner").select(*keys, "_winner.*", *aggregates)


def repartition_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], eligible: str
) -> DataFrame:
    """Repartition the input of :func:`latest_per_key` by the first column in ``keys``.

    Deduplication and all later steps on that key then reuse this one shuffle. Only hot keys are
    deduplicated beforehand, across all tasks, so their duplicates never land in one partition.
    Returns the ``keys`` and ``order_by`` columns and the boolean column ``eligible``.

    ``df`` should be a scan: it is read once to count the first key, and hot keys are read
    separately from the rest.
    """
    is_hot = hot_key_filter(df, keys[0])
    hot, cold = df.filter(is_hot), df.filter(~is_hot)
    latest_hot = latest_per_key(hot, keys, order_by, eligible).withColumn(
        eligible, lit(True)
    )
    return cold.select(latest_hot.columns).unionByName(latest_hot).repartition(keys[0])


def join_stored_rows(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct with the stored row's non-key columns, or null for a new key."""
    value_cols = [name for name in stored.columns if name not in keys]
    return df.join(
        stored.select(*keys, struct(*value_cols).alias("stored")), list(keys), "left"
    )


def change_kind(compare_cols: Sequence[str]) -> Column:
    """Classify a row from :func:`join_stored_rows` as inserted, updated or unchanged."""
    stored_values = struct(*(f"stored.{name}" for name in compare_cols))
    return (
        when(isnull("stored"), "inserted")
        .when(struct(*compare_cols) != stored_values, "updated")
        .otherwise("unchanged")
    )
