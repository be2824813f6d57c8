"""Near-duplicate clustering with b-bit MinHash LSH, without materializing each bucket's pairs.

Distinct texts that share an LSH band are candidates. Candidate pairs with a high enough estimated
similarity are verified on their full shingle sets, and the verified links are merged into
connected components.

Candidates are verified in size-bounded *blocks* (the ``home`` column) that colocate likely matches.
Each task holds one block in memory. A text from another block *probes* it only once, regardless of
how many bands or members it matches, and pairs that are already connected are skipped.

1. Compare the texts within each block, and probe each bucket's blocks with its first text (the
   pivot). This connects a cluster of close duplicates of any size in linear time.
2. If a bucket still spans several components, probe its blocks with all its texts outside the
   largest component. No candidate link is lost, and nothing is capped.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from fundgauge.llm.documents import wrap_rows, document_key, text_or_empty, unwrap_rows
from fundgauge.llm.sketches import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    estimated_similarities,
    estimated_similarity,
)
from fundgauge.llm.workers import make_batch_udf, map_batches
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.skew import salted_join, repartition_for_explode
from fundgauge.session import written

# Target block size in shingles, and the minimum shingle count assumed per text when sizing blocks.
SHINGLES_PER_BLOCK = 2**19
_MIN_SHINGLES = 2**9

# Number of a bucket's blocks per salted join slice when matching them with probes.
_BLOCKS_PER_SLICE = 8


def mark_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    home_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component. A row is ``kept`` if it has that
    id, so duplicate rows get the same flag. Null ids sort last. Null texts and texts without words
    are never linked. Texts are compared in full, other columns are ignored, and empty input
    returns an empty result.
    """
    return _with_representatives(docs, likeness, home_shingles).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    home_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns."""
    representatives = (
        _with_representatives(docs, likeness, home_shingles)
        .filter("key = leader.key")
        .select("key")
    )
    representative_rows = wrap_rows(docs, key=document_key()).join(
        representatives, "key", "left_semi"
    )
    return unwrap_rows(_deduplicate_by_key(representative_rows))


def _with_representatives(
    docs: DataFrame, likeness: SimilarityConfig, home_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and representative (``leader``)."""
    sketch_udf = make_batch_udf(
        docs.sparkSession, lambda: likeness.sketch, SKETCH_SCHEMA
    )
    texts = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    sketches = written(
        texts.withColumn("sketch", sketch_udf(col("text"))).selectExpr(
            "doc_id",
            "key",
            "unhex(sha2(text, 256)) AS digest",
            "monotonically_increasing_id() AS node",
            "sketch.*",
        )
    )
    sort_key = expr("struct(doc_id IS NULL AS is_nameless, doc_id, key, node)")
    distinct_texts = written(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
        .withColumn("node", col("first.node"))
    )
    nodes = sketches.join(distinct_texts, "node", "left_semi")
    components = _find_components(nodes, texts, likeness, home_shingles)

    clustered = written(
        distinct_texts.join(components.select("node", "component"), "node")
    )
    component_reps = clustered.groupBy("component").agg(F.min("first").alias("head"))
    digest_reps = salted_join(
        clustered, component_reps, ["component"], ["node"]
    ).select("digest", "head")
    representatives = distinct_texts.join(digest_reps, "digest", "left").select(
        "digest", "first", "head"
    )
    rows = sketches.select("doc_id", "key", "n_shingles", "digest", "node")
    return salted_join(rows, representatives, ["digest"], ["node"], "left").withColumn(
        "leader", coalesce("head", "first", sort_key)
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig, home_shingles: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares an LSH band with another."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    buckets = written(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = written(
        node_buckets.join(buckets, "bucket").select("bucket", "node", "pivot")
    )
    assignments = _assign_blocks(nodes, members, home_shingles)
    payloads = written(
        _deduplicate_by_key(texts.join(assignments, "key")).select(
            "node", "bands", "text"
        )
    )
    assignments = assignments.select("node", "home", "component", "signature")

    def merge_components(
        assignments: DataFrame, candidates: DataFrame, is_first_meeting: bool
    ) -> DataFrame:
        probes = written(_find_probe_blocks(candidates, likeness))
        links = _verify_candidate_links(
            assignments, payloads, probes, likeness, is_first_meeting
        )
        roots = written(find_connected_components(links).toDF("component", "root"))
        joined = assignments.join(roots, "component", "left")
        return written(
            joined.withColumn("component", coalesce("root", "component")).drop("root")
        )

    flagged_members = members.join(assignments, "node").withColumn(
        "calls", expr("node = pivot")
    )
    assignments = merge_components(assignments, flagged_members, is_first_meeting=True)
    non_pivots = members.filter("node != pivot").join(assignments, "node")
    return merge_components(
        assignments, _mark_probing_members(non_pivots), is_first_meeting=False
    )


def _assign_blocks(
    nodes: DataFrame, members: DataFrame, home_shingles: int
) -> DataFrame:
    """Assign each node a block (``home``) by its smallest pivot, splitting oversized blocks."""
    anchors = members.groupBy("node").agg(F.min("pivot").alias("anchor"))
    anchored_nodes = written(nodes.join(anchors, "node").drop("doc_id", "digest"))
    total_shingles = F.sum(greatest("n_shingles", lit(_MIN_SHINGLES)))
    block_counts = anchored_nodes.groupBy("anchor").agg(
        ceil(total_shingles / home_shingles).alias("homes")
    )
    return written(
        salted_join(anchored_nodes, block_counts, ["anchor"], ["node"]).selectExpr(
            "node",
            "key",
            "bands",
            "signature",
            "xxhash64(anchor, pmod(xxhash64(node), homes)) AS home",
            "node AS component",
        )
    )


def _mark_probing_members(members: DataFrame) -> DataFrame:
    """Keep multi-component buckets and flag members outside the largest component as probes."""
    unresolved_buckets = written(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return members.join(unresolved_buckets, "bucket").withColumn(
        "calls", expr("component != largest")
    )


def _find_probe_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """For each probe (flagged by ``calls``), find other blocks with a likely match in its bucket."""
    member = struct("node", "component", "signature", "calls")
    bucket_blocks = written(
        members.groupBy("bucket", "home").agg(collect_list(member).alias("hosts"))
    )
    probes = bucket_blocks.selectExpr(
        "bucket", "home AS origin", "filter(hosts, host -> host.calls) AS callers"
    ).filter("size(callers) > 0")

    def has_candidate(probe: Column) -> Column:
        # If both members are probes, only one needs to be shuffled to the other's block.
        return exists(
            "hosts",
            lambda target: (~target["calls"] | (col("origin") < col("home")))
            & (target["component"] != probe["component"])
            & (
                estimated_similarity(target["signature"], probe["signature"])
                >= likeness.least_estimate
            ),
        )

    return (
        salted_join(
            bucket_blocks,
            probes,
            ["bucket"],
            ["home"],
            rows_per_slice=_BLOCKS_PER_SLICE,
        )
        .filter("origin != home")
        .groupBy("origin", "home")
        .agg(collect_set(F.filter("callers", has_candidate)["node"]).alias("nodes"))
        .selectExpr("home", "explode(array_distinct(flatten(nodes))) AS node")
    )


def _verify_candidate_links(
    assignments: DataFrame,
    payloads: DataFrame,
    probes: DataFrame,
    likeness: SimilarityConfig,
    is_first_meeting: bool,
) -> DataFrame:
    """Colocate each block's members and probes, and return verified links between components."""
    build_side = (
        assignments
        if is_first_meeting
        else assignments.join(probes, "home", "left_semi")
    )
    probe_side = assignments.drop("home").join(probes, "node")
    combined = build_side.withColumn("is_visitor", lit(False)).unionByName(
        probe_side.withColumn("is_visitor", lit(True))
    )
    partitioned = repartition_for_explode(combined.join(payloads, "node"), ["home"])
    ordered = partitioned.sortWithinPartitions("home", "is_visitor", "component")
    compare = functools.partial(_compare_batches, likeness, is_first_meeting)
    return written(map_batches(ordered, compare, "left long, right long"))


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


class _SketchedDocument(NamedTuple):
    home: int
    is_visitor: bool
    component: int
    signature: np.ndarray
    bands: np.ndarray
    shingles: np.ndarray


class _ComparisonBlock:
    """In-memory index of one block's documents and their current components."""

    def __init__(
        self, members: list[_SketchedDocument], likeness: SimilarityConfig
    ) -> None:
        self._likeness = likeness
        self.components = np.array([doc.component for doc in members])
        self._signatures = np.stack([doc.signature for doc in members])
        self._bands = np.stack([doc.bands for doc in members])
        shingle_sets = [doc.shingles for doc in members]
        self._shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(
            shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])
        )

    def link(
        self, doc: _SketchedDocument, among: slice = slice(None)
    ) -> Iterator[tuple[int, int]]:
        """Merge the components of ``doc`` and its matches in the block, yielding each merged pair."""
        estimates = estimated_similarities(doc.signature, self._signatures[among])
        likely_matches = np.flatnonzero(estimates >= self._likeness.least_estimate)
        candidates = likely_matches[
            (self._bands[likely_matches] == doc.bands).any(axis=1)
        ]
        positions = self._shingles.searchsorted(doc.shingles) % len(self._shingles)
        is_shared = np.zeros(len(self._shingles), bool)
        is_shared[positions[self._shingles[positions] == doc.shingles]] = True

        component = doc.component
        for index in candidates.tolist():
            other_component = self.components[index]
            other_shingles = self._sets[index]
            if other_component != component and self._likeness.holds(
                np.count_nonzero(is_shared[other_shingles]),
                len(other_shingles),
                len(doc.shingles),
            ):
                component, merged_component = sorted((component, other_component))
                self.components[self.components == merged_component] = component
                yield component, merged_component


def _compare_batches(
    likeness: SimilarityConfig,
    is_first_meeting: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    docs = itertools.chain.from_iterable(
        _iter_documents(batch, likeness) for batch in batches
    )
    links = _iter_links(docs, likeness, is_first_meeting)
    while link_batch := list(itertools.islice(links, 2**14)):
        yield pa.record_batch(list(map(np.array, zip(*link_batch))), ["left", "right"])


def _iter_links(
    docs: Iterator[_SketchedDocument],
    likeness: SimilarityConfig,
    is_first_meeting: bool,
) -> Iterator[tuple[int, int]]:
    """Yield verified links, loading one block into memory at a time and streaming its probes."""
    for (_, is_probe), group in itertools.groupby(
        docs, lambda doc: (doc.home, doc.is_visitor)
    ):
        if is_probe:
            for probe in group:
                yield from block.link(probe)
            continue
        members = list(group)
        block = _ComparisonBlock(members, likeness)
        for index in range(1, len(members) if is_first_meeting else 0):
            member = members[index]._replace(component=block.components[index])
            yield from block.link(member, among=slice(index))


def _iter_documents(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[_SketchedDocument]:
    def to_matrix(name: str) -> np.ndarray:
        return batch[name].flatten().to_numpy().reshape(len(batch), -1)

    return map(
        _SketchedDocument,
        *(batch[name].to_pylist() for name in ("home", "is_visitor", "component")),
        to_matrix("signature"),
        to_matrix("bands"),
        map(likeness.shingles, batch["text"].cast(pa.binary()).to_pylist()),
    )
