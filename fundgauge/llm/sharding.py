"""Partition documents into equal-sized shards using a k-d tree over their metadata.

Each node is split along its widest dimension at the byte-weighted median, or a nearby quantile if
it covers an odd number of shards. All nodes in a level are split together, on rows without the
text column. Readers filtering by language or length range then need to open only a few shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fundgauge.llm.documents import wrap_rows, text_or_empty, unwrap_rows
from fundgauge.llm.quantiles import weighted_quantiles
from fundgauge.operators.ordering import with_running_weight
from fundgauge.session import written

# Per-document overhead in bytes, added to the size of the text.
ROW_OVERHEAD = 16

# Duplicate texts are colocated up to this fraction of a shard or the size of the largest document,
# whichever is greater.
MAX_COLOCATED_SHARE = 0.005

# A point's sort key along a dimension is its scaled coordinate followed by a tie-breaking hash.
_COORDINATE_BITS = 22
_TIE_BITS = 40


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` (contiguous index in the shard) columns.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Numeric ``dimensions``
    are min-max scaled and strings are ordered by hash. Null, NaN and infinite values sort first.

    Identical texts form a single point in the tree, unless their total size would skew the shards,
    in which case each id is a separate point. Shard sizes differ from the mean by at most the size
    of the largest point, and ties are broken by hash. Null text counts as zero bytes. Duplicate
    rows get adjacent slots. Some shards stay empty if there are fewer points than shards, and empty
    input returns an empty result.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target_bytes"
        )
    rows = wrap_rows(
        docs,
        size=octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD,
        text_hash=xxhash64(text_or_empty()),
        row_hash=xxhash64("doc_id", text_or_empty()),
        position=array(*(_coordinate(docs, dimension) for dimension in dimensions)),
    )
    metadata = written(rows.drop("row"))
    axes = range(len(dimensions))
    total_bytes, max_doc_bytes, *bounds = metadata.agg(
        expr("coalesce(sum(size), 1)"),
        expr("coalesce(max(size), 0)"),
        *(
            expr(f"array(min(position[{axis}]), max(position[{axis}]))")
            for axis in axes
        ),
    ).first()
    shards = shards or math.ceil(total_bytes / target_bytes)

    oversized_groups = written(
        metadata.groupBy("text_hash")
        .agg(
            (
                F.sum("size")
                > max(max_doc_bytes, MAX_COLOCATED_SHARE * total_bytes / shards)
            ).alias("is_split")
        )
        .filter("is_split")
    )
    sort_keys = array(
        *(_sort_key(col("position")[axis], *bounds[axis]) for axis in axes)
    )
    points = written(
        _with_point(metadata, oversized_groups)
        .groupBy("point")
        .agg(
            *map(
                expr,
                [
                    "sum(size) AS weight",
                    "count(*) AS rows",
                    "min(position) AS position",
                ],
            )
        )
        .select("point", "weight", "rows", sort_keys.alias("keys"))
        .withColumns({"shard": lit(0), "leaves": lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, axes)

    point_offsets = with_running_weight(
        points.drop("keys"), ["shard"], ["point"], col("rows")
    )
    duplicate_index = (
        row_number().over(Window.partitionBy("point").orderBy("row_hash")) - 1
    )
    return unwrap_rows(
        _with_point(rows, oversized_groups).join(point_offsets, "point"),
        size=col("size"),
        shard=col("shard"),
        slot=col("weight_before") + duplicate_index,
    )


def _split_nodes(points: DataFrame, axes: range) -> DataFrame:
    """Split each non-leaf node in two. A node covers ``leaves`` shards starting at ``shard``."""
    spans_sql = ", ".join(
        f"struct(max(keys[{axis}]) - min(keys[{axis}]) AS width, {axis} AS axis,"
        f" min(keys[{axis}]) AS low, max(keys[{axis}]) AS high)"
        for axis in axes
    )
    nodes = written(
        points.filter("leaves > 1")
        .groupBy("shard", "leaves")
        .agg(
            expr(f"array_max(array({spans_sql})) AS widest"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "shard", "widest.*", "ceil(weight / leaves * (leaves div 2)) AS target"
        )
    )
    keyed_points = points.join(
        nodes.select("shard", "axis"), "shard", "left"
    ).withColumns({"key": get("keys", "axis"), "group": col("shard")})
    medians = weighted_quantiles(
        keyed_points, nodes.withColumnRenamed("shard", "group")
    ).selectExpr("group", "if(2 * needed >= weight, cut, cut - 1) AS last_left")
    return written(
        keyed_points.join(medians, "group", "left").selectExpr(
            "point",
            "weight",
            "rows",
            "keys",
            "int(if(key <= last_left, shard, shard + leaves div 2)) AS shard",
            "int(if(key <= last_left, leaves div 2, leaves - leaves div 2)) AS leaves",
        )
    )


def _with_point(df: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    point = expr("if(is_split, row_hash, text_hash)")
    return df.join(oversized_groups, "text_hash", "left").withColumn("point", point)


def _coordinate(docs: DataFrame, dimension: str | Column) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if docs.select(value).dtypes[0][1] == "string":
        value = when(value.isNotNull(), xxhash64(value))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _sort_key(coordinate: Column, low: float | None, high: float | None) -> Column:
    normalized = lit(0) if low == high else (coordinate - low) / (high - low)
    quantized = coalesce(floor(normalized * (2**_COORDINATE_BITS - 2)) + 1, lit(0))
    return shiftleft(quantized, _TIE_BITS) + shiftrightunsigned("point", 64 - _TIE_BITS)
