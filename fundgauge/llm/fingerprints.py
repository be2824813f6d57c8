"""Weighted MinHash document fingerprints using consistent weighted sampling.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two
fingerprints match on a sample with probability sum(min) / sum(max) of their term weights, the
generalised Jaccard similarity. Similarity therefore reflects term frequency, not just presence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundgauge.llm.documents import unwrap_rows

# With 64 samples, the standard error of a similarity estimate is at most 0.0625.
NUM_SAMPLES = 64

# Hex digits per sample in a fingerprint.
SAMPLE_DIGITS = 8

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A sample's minimum draw is exponentially distributed with the total weight as its rate. It exceeds
# this multiple of its mean with probability 4e-8, about that of a float collision between draws.
_PRUNE_THRESHOLD = 17

# Number of uniform variates per draw, and the bit width of each.
_UNIFORMS_PER_SAMPLE = 5
_UNIFORM_BITS = 31


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    terms: Column | None = None,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each row; other columns are ignored.

    ``terms`` is an array of distinct ``term`` values, each with a positive ``weight``. It defaults
    to the :func:`term_frequencies` of the full ``text``. Rows without terms, such as null or empty
    texts, get an all-zero fingerprint. Keys may be null or duplicated: there is exactly one output
    row per input row. Terms are sampled map-side, so only the samples are shuffled.
    """
    terms = term_frequencies(col("text")) if terms is None else terms
    total_weight = "aggregate(terms, 0D, (sum, entry) -> sum + entry.weight)"
    weighted_terms = (
        docs.select(struct(*keys).alias("row"), terms.alias("terms"))
        .selectExpr(
            "row",
            "terms",
            "xxhash64(terms) AS content",
            f"try_divide({_PRUNE_THRESHOLD}, {total_weight}) AS hopeless",
        )
        .selectExpr(
            "row", "content", "hopeless", "posexplode_outer(terms) AS (place, entry)"
        )
        .selectExpr(
            "row",
            "content",
            "place",
            *(
                f"xxhash64({n}, entry.term) & {2**_UNIFORM_BITS - 1} AS seed_{n}"
                for n in range(_UNIFORMS_PER_SAMPLE)
            ),
            "coalesce(ln(entry.weight), 0D) AS log_weight",
            "coalesce(hopeless * entry.weight, 0D) AS reach",
        )
    )
    min_draws = (expr(f"min({_draw_sql(sample)})") for sample in range(samples))
    sampled = weighted_terms.groupBy("row", "content").agg(
        array(*min_draws).alias("draws"),
        expr("count_if(coalesce(place, 0) = 0) AS copies"),
    )
    exploded = sampled.select("row", "draws", expr("explode(sequence(1, copies))"))
    return unwrap_rows(
        exploded, fingerprint=array_join(transform("draws", _draw_to_hex), "")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples on which two fingerprints match, or null if either is null."""
    left_samples, right_samples = (
        regexp_extract_all(side, lit(f"(.{{{SAMPLE_DIGITS}}})"))
        for side in (left, right)
    )
    matches = F.filter(
        zip_with(left_samples, right_samples, lambda a, b: a == b), lambda x: x
    )
    return array_size(matches) * SAMPLE_DIGITS / F.length(left)


def term_frequencies(text: Column) -> Column:
    """Return the hash of each distinct lowercased word as ``term`` and its count as ``weight``."""
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)

    def run_length_encode(terms: Column) -> Column:
        positions = transform(terms, lambda _, pos: pos)
        run_ends = F.filter(
            positions, lambda pos: ~terms[pos].eqNullSafe(get(terms, pos + 1))
        )

        def encode_run(ends: Column, index: Column) -> Column:
            length = ends[index] - coalesce(get(ends, index - 1), lit(-1))
            return struct(terms[ends[index]].alias("term"), length.alias("weight"))

        return _evaluate_once(
            run_ends, lambda ends: transform(ends, lambda _, i: encode_run(ends, i))
        )

    return _evaluate_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def _draw_sql(sample: int) -> str:
    """Build the SQL for a term's draw in one sample. The term with the minimum draw is selected.

    With r and c from Gamma(2, 1) and beta uniform, all determined by term and sample, the weight S
    is quantised to step t = floor(ln S / r + beta), and the draw is c / exp(r (t - beta + 1)). The
    draw depends only on term and step, so it can represent that pair in the fingerprint.

    Logarithms dominate the cost, so terms are first pruned using two lower bounds. With
    r = -ln p and c = -ln q, the draw is at least (1 - q) p / S. A weight of 1, the common case, is
    always on step 0, where the draw c p / p^beta is tightly bounded using c >= 2 (1 - q^(1/2)) and
    p^(beta/4) <= 1 - beta (1 - p^(1/4)).
    """
    *uniforms, beta = (
        _uniform_sql(sample, index) for index in range(_UNIFORMS_PER_SAMPLE)
    )
    p, q = (f"({' * '.join(pair)})" for pair in (uniforms[:2], uniforms[2:]))
    r, c = f"(-ln({p}))", f"(-ln({q}))"
    step = f"if(log_weight = 0, 0L, floor(log_weight / {r} + {beta}))"
    draw = f"float({c} / exp({r} * ({step} - {beta} + 1)))"
    step_zero_check = f"sqrt(sqrt(2 * (1 - sqrt({q})) * {p} / reach)) < 1 - {beta} * (1 - sqrt(sqrt({p})))"
    is_candidate = f"(1 - {q}) * {p} < reach AND (log_weight != 0 OR {step_zero_check})"
    return f"CASE WHEN {is_candidate} THEN {draw} END"


def _uniform_sql(sample: int, index: int) -> str:
    """Build SQL that permutes a term hash by a per-sample odd factor and scales it to (0, 1)."""
    digest = hashlib.sha256(f"{sample} {index}".encode()).hexdigest()
    factor = int(digest, 16) % 2**_UNIFORM_BITS | 1
    return f"((((seed_{index} * {factor}) & {2**_UNIFORM_BITS - 1}) + 0.5D) * {2.0**-_UNIFORM_BITS}D)"


def _draw_to_hex(draw: Column) -> Column:
    hashed = when(draw.isNull(), 0).otherwise(xxhash64(draw))
    return lower(lpad(F.hex(pmod(hashed, lit(16**SAMPLE_DIGITS))), SAMPLE_DIGITS, "0"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return transform(array(value), func)[0]
