"""Skew-resistant exact deduplication that resolves heavy hitters before the shuffle.

Mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", 2012) find every digest that
occurs in more than ``1 / (counters + 1)`` of the rows. These are counted exactly, and the ids to
keep are broadcast. All other digests are too rare to overload a task and are shuffled as usual.

Texts are compared by SHA-256 digest, with null treated as empty. Each duplicate group keeps the row
with the largest ``doc_id``; null ids rank lowest. If several rows tie, exactly one is kept. Empty
input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from fundgauge.llm.documents import wrap_rows, text_or_empty, unwrap_rows
from fundgauge.session import written

# Counters per summary. Also the maximum number of digests that are broadcast.
NUM_COUNTERS = 4096

# Summaries are built per block of at most 2**20 rows, merged into this many groups, then globally.
_BLOCK_BITS = 20
_MERGE_GROUPS = 512


def mark_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    No text is shuffled. Other columns of ``docs`` are ignored.
    """
    digests = written(docs.select("doc_id", _text_digest().alias("digest")))
    rows = _join_heavy_hitters(digests, find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    shuffled = rows.filter(~col("is_beaten")).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": coalesce("group_size", count("*").over(digest_window)),
            "kept": _duplicate_rank() == 1,
        }
    )
    marked = shuffled.unionByName(
        rows.filter("is_beaten").withColumn("kept", lit(False))
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    rows = wrap_rows(docs, doc_id=col("doc_id"), digest=_text_digest())
    heavy_hitters = find_heavy_hitters(written(rows.drop("row")), counters)
    candidates = _join_heavy_hitters(rows, heavy_hitters).filter(~col("is_beaten"))
    return unwrap_rows(
        candidates.withColumn("place", _duplicate_rank()).filter("place = 1")
    )


def find_heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return exact ``keep_id`` and ``group_size`` for digests in over 1/(counters + 1) of rows."""
    min_group_size = max(2, digests.count() // (counters + 1) + 1)
    keyed = digests.withColumn("key", xxhash64("digest"))
    return written(
        keyed.join(broadcast(misra_gries(keyed, counters)), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") >= min_group_size)
    )


def misra_gries(rows: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` frequent ``key`` values, each with an approximate ``count``.

    Counts are underestimated by at most rows/(counters + 1). Blocks are assigned by row position,
    so a hot key cannot skew their size.
    """
    block_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    summaries = rows.select(block_id.alias("summary"), "key", lit(1).alias("count"))
    for merge_key in (col("summary"), pmod(xxhash64("summary"), _MERGE_GROUPS), lit(0)):
        summaries = _merge_summaries(
            summaries.withColumn("summary", merge_key), counters
        )
    return summaries.drop("summary")


def _merge_summaries(summaries: DataFrame, counters: int) -> DataFrame:
    """Sum each summary's counts by key, subtract the (counters + 1)th largest, keep positives."""
    totals = summaries.groupBy("summary", "key").agg(F.sum("count").alias("count"))
    by_count = Window.partitionBy("summary").orderBy(desc("count"))
    full_window = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("count", counters + 1).over(full_window), lit(0))
    return totals.withColumn("count", col("count") - decrement).filter("count > 0")


def _join_heavy_hitters(rows: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    is_duplicate = isnotnull("group_size") & ~equal_null("doc_id", "keep_id")
    return rows.join(broadcast(heavy_hitters), "digest", "left").withColumn(
        "is_beaten", is_duplicate
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _duplicate_rank() -> Column:
    return row_number().over(Window.partitionBy("digest").orderBy(desc("doc_id")))
