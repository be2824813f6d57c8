"""Approximate nearest neighbour search over unit vectors, linear in the number of vectors.

Vectors are sorted by random-hyperplane LSH signature (Charikar, 2002), which places similar vectors
close together. The sorted order is split into equal blocks, and each block is searched separately.
Several independent sort orders recover neighbours that any single order separates.
Unlike hash buckets, blocks stay balanced even if a third of all vectors are identical.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, pandas_udf, posexplode

from fundgauge.operators.ordering import top_n_per_group, with_running_weight

BLOCK_SIZE = 384
NUM_SORT_ORDERS = 10

_SIGNATURE_BITS = 64
_SEED = 20_180_101


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
    num_orders: int = NUM_SORT_ORDERS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``key`` by dot product of its unit ``vector``.

    Returns ``key``, ``place``, ``neighbour`` and the pair's exact ``similarity``. Every key gets
    ``k`` neighbours, or all other keys if there are fewer. ``vectors`` is read several times and
    should be checkpointed.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(f"blocks of {block_size} cannot always supply {k} neighbours")
    num_blocks = math.ceil(vectors.count() / block_size)
    signatures = posexplode(
        _signatures(col("vector"), num_orders if num_blocks > 1 else 1)
    )
    hashed = vectors.select("key", "vector", signatures.alias("order_no", "signature"))
    numbered = with_running_weight(hashed, ["order_no"], ["signature", "key"], lit(1))
    block_id = floor(col("weight_before") / col("group_weight") * num_blocks)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key")
        keys = pdf["key"].to_numpy()
        matrix = np.stack(pdf["vector"])
        scores = matrix @ matrix.T
        np.fill_diagonal(scores, -np.inf)
        num_neighbours = min(k, len(keys) - 1)
        src = np.repeat(np.arange(len(keys)), num_neighbours)
        dst = np.argpartition(-scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        similarity = scores[src, dst].clip(-1, 1)
        return pd.DataFrame(
            {"key": keys[src], "neighbour": keys[dst], "similarity": similarity}
        )

    key_type = vectors.schema["key"].dataType.simpleString()
    candidates = (
        numbered.select("key", "vector", "order_no", block_id.alias("block"))
        .groupBy("order_no", "block")
        .applyInPandas(
            search_block, f"key {key_type}, neighbour {key_type}, similarity double"
        )
    )
    pairs = candidates.repartition("key").groupBy("key", "neighbour")
    unique_pairs = pairs.agg(F.max("similarity").alias("similarity"))
    top_k = top_n_per_group(unique_pairs, ["key"], [desc("similarity"), "neighbour"], k)
    return top_k.select("key", "place", "neighbour", "similarity")


def _signatures(vector: Column, num_orders: int) -> Column:
    @pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        shape = (matrix.shape[1], num_orders * _SIGNATURE_BITS)
        hyperplanes = np.random.default_rng(_SEED).normal(size=shape)
        packed = np.packbits(matrix @ hyperplanes > 0, axis=1)
        return pd.Series(list(packed.view(">i8").astype(np.int64)))

    return compute_signatures(vector)
