"""Join search patterns to the texts that contain them, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    encode,
    explode,
    expr,
    lit,
)

from fundgauge.operators.skew import salted_join

# Patterns shorter than LONG_PATTERN_LENGTH are matched against text sections that overlap by that
# length, so no step has to carry a copy of a long text for each of its characters.
LONG_PATTERN_LENGTH = 128
SECTION_LENGTH = 1_024

# A pattern's anchor is its prefix, using the largest of these widths that fits.
ANCHOR_WIDTHS = (1, 4, 12, LONG_PATTERN_LENGTH)

# A fixed-width encoding gives constant-time access to any offset; UTF-8 is scanned from the start.
_ENCODING, _CHARACTER_BYTES = "UTF-32", 4

_PART_KEY = ["key", "part_id"]


def find_substring_matches(
    patterns: DataFrame, texts: DataFrame, limit: int
) -> DataFrame:
    """For each distinct ``needle``, find the ``limit`` smallest keys with a ``text`` containing it.

    ``texts`` has ``key`` and ``text`` columns, with a few rows per key. Returns ``needle``, ``key``
    and ``place``. Matching is literal and exact for patterns and texts of any length.

    Patterns are aggregated into a set of lengths per anchor. Wherever an anchor occurs in a text,
    candidate substrings of those lengths are extracted and equi-joined to the patterns. The cost
    per text therefore depends on its own length and not on the number of patterns, regardless of
    how many of them match.
    """
    patterns = patterns.filter("needle != ''").withColumn(
        "piece", encode("needle", _ENCODING)
    )
    width = f"array_max(filter(array{ANCHOR_WIDTHS}, width -> width <= length(needle)))"
    lengths_by_anchor = patterns.groupBy(
        expr(f"xxhash64({_substring_sql('piece', '0', width)}) AS anchor")
    ).agg(collect_set(F.length("needle")).alias("lengths"))
    parts = _split_into_parts(texts)
    candidates = (
        salted_join(
            _extract_anchors(parts), lengths_by_anchor, ["anchor"], spread_by=_PART_KEY
        )
        .join(parts, _PART_KEY)
        .withColumn("length", explode("lengths"))
        .filter("offset + length <= characters")
        .selectExpr("key", f"{_substring_sql('code', 'offset', 'length')} AS piece")
    )
    rank = dense_rank().over(Window.partitionBy("piece").orderBy("key"))
    top_candidates = (
        candidates.withColumn("place", rank).filter(col("place") <= limit).distinct()
    )
    return top_candidates.join(patterns, "piece").select("needle", "key", "place")


def _split_into_parts(texts: DataFrame) -> DataFrame:
    """Return each text and its sections, encoded in ``code`` with the length in ``characters``."""
    # Each match captures a section in a lookahead, then advances by its length minus the overlap.
    section_regex = f"(?s)(?=(.{{1,{SECTION_LENGTH}}})).{{1,{SECTION_LENGTH - LONG_PATTERN_LENGTH}}}"
    sections = f"regexp_extract_all(text, '{section_regex}')"
    parts = texts.selectExpr(
        "key", f"explode(array_union({sections}, array(text))) AS part"
    )
    return parts.selectExpr(
        "key",
        "xxhash64(part) AS part_id",
        f"encode(part, '{_ENCODING}') AS code",
        "length(part) AS characters",
    )


def _extract_anchors(parts: DataFrame) -> DataFrame:
    """Hash an ``anchor`` per width and ``offset``; unsplit long texts use only the widest."""
    anchor = f"xxhash64({_substring_sql('whole', 'offset', 'width')})"
    hashes = f"transform(sequence(0, characters - width), offset -> {anchor})"
    # A binary column is copied on every read, so bind it to a lambda argument, which is not.
    single_read_hashes = f"flatten(transform(array(code), whole -> {hashes}))"
    return (
        parts.withColumn("width", explode(lit(list(ANCHOR_WIDTHS))))
        .filter(
            f"width <= characters AND (characters <= {SECTION_LENGTH} OR width = {LONG_PATTERN_LENGTH})"
        )
        .selectExpr(*_PART_KEY, f"posexplode({single_read_hashes}) AS (offset, anchor)")
    )


def _substring_sql(encoded: str, offset: str, length: str) -> str:
    return f"substr({encoded}, {offset} * {_CHARACTER_BYTES} + 1, {length} * {_CHARACTER_BYTES})"
