"""Resample a corpus to hierarchical mixture weights, for example by domain, language and source.

A node's token budget is split among its children by weight. If a child cannot fill its budget even
with upsampling, the shortfall is redistributed to its siblings, and to the parent's siblings only
once the whole subtree is exhausted. Each leaf then samples its documents, in a different seeded
order per epoch, until its budget is met.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fundgauge.llm.documents import wrap_rows, unwrap_rows
from fundgauge.llm.quantiles import weighted_quantiles
from fundgauge.session import written

_ORDER_BITS = 62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a column to group ``by`` and its values' relative weights.

    Unlisted values and nulls get the ``default`` weight. A weight of 0 excludes a branch.
    """

    by: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def value(self) -> Column:
        """Return a document's grouping value at this level, cast to string."""
        return (col(self.by) if isinstance(self.by, str) else self.by).cast("string")

    def weight(self, value: Column) -> Column:
        """Look up the weight of a grouping value, falling back to ``default``."""
        weight_map = create_map(*map(lit, itertools.chain(*self.weights.items())))
        return coalesce(
            weight_map.cast("map<string, double>")[value], lit(float(self.default))
        )


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    token_count: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the sampled rows with all their columns, once for each epoch they appear in.

    The zero-based epoch is added as ``epoch_column``, replacing any column of that name.
    ``total_tokens`` defaults to the corpus size, and ``token_count`` to the text's word count.
    Each leaf includes the document that reaches its budget. If the corpus cannot supply the total,
    every leaf with a positive weight contributes ``max_epochs`` epochs.

    Null is treated as a regular branch. A document whose token count is null or below 1 uses no
    budget and is selected by its position in the sampling order. Duplicate rows all count and are
    selected together. Empty input produces an empty result. Sampling depends on ids, texts and the
    seed, not on row order.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "give at least one level and one epoch, and no negative total_tokens"
        )
    token_count = (
        regexp_count("text", lit(r"\S+")) if token_count is None else token_count
    )
    rows = wrap_rows(
        docs,
        path=array(*(level.value() for level in levels)),
        identity=xxhash64("doc_id", "text"),
        tokens=greatest(token_count.cast("long"), lit(0)),
    )
    doc_metadata = written(rows.drop("row"))
    leaves = written(doc_metadata.groupBy("path").agg(F.sum("tokens").alias("supply")))
    epochs = written(
        allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs).selectExpr(
            "path", "budget div supply AS whole_epochs", "budget % supply AS rest"
        )
    )

    sort_key = shiftrightunsigned(
        xxhash64(lit(seed), "whole_epochs", "identity"), 64 - _ORDER_BITS
    )
    last_epoch_docs = doc_metadata.join(epochs, "path").select(
        "path", sort_key, "tokens"
    )
    cutoffs = weighted_quantiles(
        last_epoch_docs.toDF("group", "key", "weight"),
        epochs.filter("rest > 0").selectExpr(
            "path AS group", "rest AS target", "0L AS low", f"{2**_ORDER_BITS} AS high"
        ),
    )
    plan = written(
        epochs.join(cutoffs.selectExpr("group AS path", "cut"), "path", "left")
    )
    copies = col("whole_epochs") + when(sort_key <= col("cut"), 1).otherwise(0)
    sampled = (
        rows.join(plan, "path")
        .withColumn("copies", copies.cast("int"))
        .filter("copies > 0")
    )
    exploded = sampled.selectExpr("row", "explode(sequence(0, copies - 1)) AS epoch")
    return unwrap_rows(
        exploded, **({epoch_column: col("epoch")} if epoch_column else {})
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    """Return the eligible ``leaves`` (``path``, ``supply``) with their token ``budget`` added."""
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    eligible_leaves = leaves.filter(least("supply", *weights) > 0)
    nodes = leaves.agg(coalesce(lit(total_tokens), F.sum("supply")).alias("budget"))
    nodes = nodes.withColumn("path", array().cast("array<string>"))
    for depth, weight in enumerate(weights):
        children = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(F.sum("supply").alias("supply"))
        with_parent_budget = children.withColumn(
            "parent", F.slice("path", 1, depth)
        ).join(nodes.selectExpr("path AS parent", "budget"), "parent")
        child_budget = _fair_share(weight, col("supply") * max_epochs)
        nodes = with_parent_budget.select(
            "path", "supply", child_budget.alias("budget")
        )
    return nodes.withColumn("budget", F.round("budget").cast("long"))


def _fair_share(weight: Column, capacity: Column) -> Column:
    """Return a child's weighted max-min fair share of its parent's ``budget`` (water-filling).

    Each child gets its weight times a common rate, capped at its capacity. Children are sorted by
    capacity / weight. Assuming that all preceding children are saturated gives a candidate rate for
    the rest, and the largest candidate is the common rate.
    """
    asc_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    desc_window = Window.partitionBy("parent").orderBy(
        (capacity / weight).desc(), desc("path")
    )
    remaining = col("budget") - (F.sum(capacity).over(asc_window) - capacity)
    rate = F.max(remaining / F.sum(weight).over(desc_window)).over(
        Window.partitionBy("parent")
    )
    return least(capacity, rate * weight)
