"""Prefilter rows with a Bloom filter at scan time, before they are parsed or shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Number of 64-bit words in the filter, which bounds its broadcast size. With four million lookup
# keys the false positive rate is below 1%.
_NUM_WORDS = 2**20
_BITS_PER_KEY = 4


def bloom_filter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``lookup``, plus false positives, without shuffling ``df``.

    Once there are too many keys to broadcast, a semi-join would shuffle every row, including large
    text columns. The Bloom filter has a bounded size; more keys only make it less selective.
    Follow it with an exact join on the filtered rows.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {_NUM_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = (word_index == col("_word")) & expr(f"(({mask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
