"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fundgauge.operators.skew import salted_join
from fundgauge.session import checkpoint_dataframe


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``edges`` is an undirected two-column edge list; self-loops and duplicates are ignored.
    """
    edge_cols = edges.columns
    graph = _deduplicate_edges(
        edges.select(
            greatest(*edge_cols).alias("node"), least(*edge_cols).alias("neighbour")
        )
    )
    while not _is_star_forest(graph):
        graph = _small_star(_large_star(graph))
    return graph.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("least")
    )
    joined = salted_join(edges, minima, ["neighbour"], spread_by=["node"], how="left")
    return checkpoint_dataframe(
        joined.select("node", coalesce("least", "neighbour").alias("neighbour"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    minima = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    joined = salted_join(edges, minima, ["node"], spread_by=["neighbour"])
    node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return _deduplicate_edges(
        joined.select(node.alias("node"), col("least").alias("neighbour"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_dataframe(edges.filter("node != neighbour").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = edges.select(posexplode(array("node", "neighbour")).alias("side", "end"))
    violates_star = (F.min("side") == 0) & (count("*") > 1)
    return (
        nodes.groupBy("end")
        .agg(violates_star.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
