"""Mitigate data skew when a few keys or a few files hold most of the rows."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, xxhash64

from fundgauge.session import get_shuffle_partitions

# Target rows per salt bucket of a hot key. The bucket count is capped at what tasks can use.
ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 20_000

# Keeps the hot key broadcast (one hash and one count per key) under 2 MB.
MAX_HOT_KEYS = 100_000

# A key with up to this many rows is too small a fraction of a partition to cause a straggler.
ROWS_PER_KEY = 10_000

# Minimum compressed bytes that justify a separate task, and the typical Parquet row group size.
MIN_TASK_BYTES = 2**18
ROW_GROUP_BYTES = 2**27

# Target number of rows sorted per task, about 150 MB of full raw quote records.
ROWS_PER_PORTION = 500_000

# Keys are counted in this many hash buckets, so the result stays small at any key cardinality.
KEY_BUCKETS = 2**14


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Equi-join a skewed ``df`` to a ``lookup`` with few rows per key, salting the hot keys.

    A key with more than ``rows_per_slice`` rows is split into salt buckets by a hash of
    ``spread_by``, and its lookup rows are replicated once per bucket. Other keys join as usual, so
    the result matches a plain join. The salt is deterministic and thus safe under task retries.

    Adaptive query execution (AQE) is not enough: it does not split a skewed join whose lookup side
    comes directly from an aggregate on the join key, as most lookups here do.

    The keys of ``df`` are read twice; checkpoint it if it is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = broadcast(
        df.groupBy(expr(f"{key_hash} AS _hash"))
        .agg(
            expr(
                f"least(ceil(count(*) / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS _slices"
            )
        )
        .filter("_slices > 1")
        .orderBy(desc("_slices"), "_hash")
        .limit(MAX_HOT_KEYS)
    )
    is_hot = expr(f"{key_hash} = _hash")
    num_salts = "coalesce(_slices, 1)"
    salted = df.join(hot_keys, is_hot, "left").selectExpr(
        *df.columns, f"pmod(xxhash64({', '.join(spread_by)}), {num_salts}) AS _slice"
    )
    replicated = lookup.join(hot_keys, is_hot, "left").selectExpr(
        *lookup.columns, f"explode(sequence(0, {num_salts} - 1)) AS _slice"
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def hot_key_filter(df: DataFrame, key: str) -> Column:
    """Return a predicate matching hot keys and any other keys that share their hash buckets.

    The ``key`` column is read once and counted per bucket. An unmatched key has at most twice the
    average bucket size plus ``ROWS_PER_KEY`` rows.
    """
    bucket = pmod(xxhash64(key), KEY_BUCKETS)
    sizes = dict(df.groupBy(bucket).count().collect())
    threshold = 2 * sum(sizes.values()) / KEY_BUCKETS + ROWS_PER_KEY
    hot_buckets = [bucket_id for bucket_id, size in sizes.items() if size > threshold]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def aggregate_in_chunks(
    scan: DataFrame, keys: Sequence[Column], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(scan)`` with bounded task sizes. ``aggregate`` must group by ``keys``.

    An aggregate that keeps whole rows sorts each task's entire input, both before and after the
    shuffle. This counts the rows first and repartitions them by key into a proportional number of
    partitions, so each task sorts one chunk only once.

    A key with more rows than one chunk shows up as a hot bucket. Those rows are partitioned by
    their position in the Parquet files instead, and partially aggregated before the final shuffle.
    """
    bucket = pmod(xxhash64(*keys), KEY_BUCKETS)
    sizes = dict(scan.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    if total <= ROWS_PER_PORTION:
        return aggregate(scan)

    def repartition_and_agg(
        df: DataFrame, num_rows: int, by: Sequence[Column | str]
    ) -> DataFrame:
        cores = scan.sparkSession.sparkContext.defaultParallelism
        return aggregate(
            df.repartition(max(math.ceil(num_rows / ROWS_PER_PORTION), cores), *by)
        )

    hot_buckets = [
        b for b, size in sizes.items() if size > total / KEY_BUCKETS + ROWS_PER_PORTION
    ]
    if not hot_buckets:
        return repartition_and_agg(scan, total, keys)
    is_hot = bucket.isin(hot_buckets)
    hot_row_count = sum(map(sizes.get, hot_buckets))
    position_cols = ["_metadata.file_path", "_metadata.row_index"]
    cold = repartition_and_agg(scan.filter(~is_hot), total - hot_row_count, keys)
    return cold.unionByName(
        repartition_and_agg(scan.filter(is_hot), hot_row_count, position_cols)
    )


def repartition_for_two_sorts(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into half-size partitions for tasks that buffer two sorts at once.

    Spark collapses this with an immediately preceding repartition, and skips it if the data
    already has this partitioning.
    """
    return df.repartition(2 * get_shuffle_partitions(df.sparkSession), key)


def repartition_for_explode(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition rows ahead of an explode with a large fan-out.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their
    size before the explode, leaving all the work to a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def sort_for_explode(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_for_explode`, but also sort the rows globally."""
    partitioned = df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *by)
    return partitioned.sortWithinPartitions(*by)


def repartition_small_scan(
    scan: DataFrame, task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Repartition a scan of a few small Parquet files across cores before expensive per-row work.

    Spark cannot split a row group, so that work would otherwise run in one or two tasks. Rows are
    partitioned by their index in the file, which avoids key skew. Larger tables already split well
    and are returned unchanged.
    """
    num_tasks = _estimate_small_scan_tasks(scan, task_bytes)
    return scan.repartition(num_tasks, "_metadata.row_index") if num_tasks else scan


def split_small_scan_without_shuffle(
    scan: DataFrame, task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Like :func:`repartition_small_scan`, but each task filters a full scan to avoid a shuffle.

    This suits a small number of long texts, which cost far more to parse than to read.
    """
    num_tasks = _estimate_small_scan_tasks(scan, task_bytes)
    splits = (
        scan.filter(f"_metadata.row_index % {num_tasks} = {i}")
        for i in range(num_tasks)
    )
    # Without the coalesce, Spark would plan and compile the downstream steps once per split.
    return (
        functools.reduce(DataFrame.union, splits).coalesce(num_tasks)
        if num_tasks
        else scan
    )


def _estimate_small_scan_tasks(scan: DataFrame, task_bytes: int) -> int:
    """Return the target task count for a scan, or 0 if Spark's default splitting is sufficient."""
    size = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = min(size // task_bytes, scan.sparkSession.sparkContext.defaultParallelism)
    needs_split = (
        size <= ROW_GROUP_BYTES and tasks > 1 and tasks >= 2 * len(scan.inputFiles())
    )
    return tasks if needs_split else 0
