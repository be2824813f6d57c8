"""Word shingling, b-bit MinHash signatures and Jaccard similarity estimation.

See Li and Koenig, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftrightunsigned

# MinHash values per signature, low bits kept per value, and 64-bit words per packed signature.
NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2
SIGNATURE_WORDS = NUM_PERMUTATIONS * BITS_PER_HASH // 64

# False negative rates at the threshold: a pair shares no LSH band, or its estimate is too low.
BAND_MISS_RATE = 1e-5
ESTIMATE_MISS_RATE = 1e-6

SKETCH_SCHEMA = "n_shingles long, bands array<long>, signature array<long>"

_COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
_FIELD_SHIFTS = np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)
_FIELD_LOW_BITS = sum(1 << shift for shift in range(0, 64, BITS_PER_HASH))
_SHINGLE_BATCH_SIZE = 512

# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: the minimum Jaccard similarity in percent, and words per shingle."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 10 to 100 and shingle_words positive"
            )

    @functools.cached_property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that satisfies ``BAND_MISS_RATE`` at the threshold."""
        return max(
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if (1 - (self.percent / 100) ** rows) ** (NUM_PERMUTATIONS // rows)
            <= BAND_MISS_RATE
        )

    @functools.cached_property
    def least_estimate(self) -> float:
        """The estimated similarity cutoff that satisfies ``ESTIMATE_MISS_RATE`` at the threshold."""
        p_mismatch = (1 - self.percent / 100) * (1 - _COLLISION_PROBABILITY)
        binomial_cdf = itertools.accumulate(
            math.comb(NUM_PERMUTATIONS, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (NUM_PERMUTATIONS - k)
            for k in range(NUM_PERMUTATIONS + 1)
        )
        return _estimate_jaccard(
            sum(p < 1 - ESTIMATE_MISS_RATE for p in binomial_cdf) + 0.5
        )

    def holds(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        """Return whether two sets meet the Jaccard threshold, given their sizes and overlap."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter
        than ``shingle_words`` produces one shingle, and a text with no words produces none.
        """
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes ^ hashes >> 31) * _MIX_MULTIPLIERS[0] + words[offset:][
                : len(hashes)
            ]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the shingle count, LSH band keys and packed signature for each text."""
        shingle_sets = [
            self.shingles(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        minhashes = np.stack(
            [_compute_minhashes(shingles) for shingles in shingle_sets]
        ).astype(np.uint64)
        # The low bits of a product depend only on the low bits of the shingle, so mix once more.
        minhashes = _mix_hashes(
            minhashes << 32 | np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
        )
        band_hashes = minhashes[
            :, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % self.band_rows
        ]
        bands = band_hashes.reshape(len(shingle_sets), -1, self.band_rows).sum(axis=2)
        fields = (minhashes % 2**BITS_PER_HASH).reshape(
            len(shingle_sets), SIGNATURE_WORDS, -1
        )
        signatures = (fields << _FIELD_SHIFTS).sum(axis=2)
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            _to_list_array(bands),
            _to_list_array(signatures),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands", "signature"])


def estimated_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two signature columns, correcting for b-bit collisions."""
    mismatches = (
        _mismatch_bits(left[word].bitwiseXOR(right[word]))
        for word in range(SIGNATURE_WORDS)
    )
    return _estimate_jaccard(sum(map(bit_count, mismatches)))


def estimated_similarities(signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity between one signature and each row of a signature matrix."""
    xor_bits = candidates ^ signature
    mismatches = functools.reduce(
        np.bitwise_or, (xor_bits >> shift for shift in range(BITS_PER_HASH))
    )
    return _estimate_jaccard(np.bitwise_count(mismatches & _FIELD_LOW_BITS).sum(axis=1))


def _mismatch_bits(xor_bits: Column) -> Column:
    shifted = (shiftrightunsigned(xor_bits, shift) for shift in range(BITS_PER_HASH))
    return functools.reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(
        _FIELD_LOW_BITS
    )


def _estimate_jaccard(num_mismatches):
    """Estimate Jaccard similarity, correcting the upward bias from low-bit hash collisions."""
    return 1 - num_mismatches / (NUM_PERMUTATIONS * (1 - _COLLISION_PROBABILITY))


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    multipliers, xor_masks = _permutations()
    values = shingles.astype(np.uint32)[:, None]
    minhashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE] ^ xor_masks
        permuted *= multipliers
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = _mix_hashes(
        _mix_hashes(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
    )
    return seeds.astype(np.uint32) | 1, (seeds >> 32).astype(np.uint32)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
