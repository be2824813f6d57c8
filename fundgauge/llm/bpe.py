"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent corpus words.

Spark counts words across all documents. The most frequent are compiled into a transducer that
every executor memory-maps; all other words fall back to pairwise BPE merging. Token IDs match the
``tokenizers`` library regardless of the lexicon's contents. They are packed as little-endian
unsigned 32-bit integers and can be read with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, length, lit
from tokenizers import Regex, pre_tokenizers

from fundgauge.llm.chunks import (
    ID_TYPE,
    split_into_chunks,
    encode_in_chunks,
    concat_segments,
    pack_ids,
    unpack_ids,
)
from fundgauge.llm.documents import wrap_rows, text_or_empty, unwrap_rows
from fundgauge.llm.transducer import Lexicon, compile_lexicon
from fundgauge.llm.workers import make_batch_udf, distribute_file, map_batches
from fundgauge.session import written

# Size limits for the lexicon, which is compiled on the driver. They affect only performance.
LEXICON_WORDS = 100_000
MAX_WORD_BYTES = 48

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Number of slices whose word counts a task pre-aggregates before the shuffle.
_SLICES_PER_COUNT_BATCH = 8


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    lexicon: bytes | None = None,
    verify: bool = False,
) -> DataFrame:
    """Add the packed ``ids`` and ``n_tokens`` of each full text, replacing any such columns.

    ``lexicon`` is the output of :func:`build_lexicon` for this tokenizer; by default it is built
    from ``docs_df``. With ``verify``, the same worker also adds ``decoded``, as in :func:`decode`.

    Null or empty text yields no IDs. Special tokens in the text map to their IDs. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output.
    """
    spark = docs_df.sparkSession
    vocabulary_file = _distribute_vocabulary(spark, tokenizer_path)
    lexicon_file = distribute_file(
        spark, lexicon or build_lexicon(docs_df, tokenizer_path), ".lexicon"
    )

    def init_encoder() -> Callable[[pa.Array], pa.Array]:
        return _build_encoder(
            _load_vocabulary(vocabulary_file),
            Lexicon(SparkFiles.get(lexicon_file)),
            verify,
        )

    encoded = make_batch_udf(spark, init_encoder, "ids binary, decoded string")(
        text_or_empty()
    )
    return unwrap_rows(
        wrap_rows(docs_df, encoded=encoded),
        ids=col("encoded.ids"),
        n_tokens=expr(f"length(encoded.ids) div {ID_TYPE.itemsize}"),
        **({"decoded": col("encoded.decoded")} if verify else {}),
    )


def decode(sequences_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` text column, replacing it if it exists.

    Null is treated as an empty sequence. Special tokens are kept as text, unknown IDs are skipped,
    and invalid UTF-8 bytes become replacement characters.
    """
    vocabulary_file = _distribute_vocabulary(sequences_df.sparkSession, tokenizer_path)
    decode_udf = make_batch_udf(
        sequences_df.sparkSession,
        lambda: _load_vocabulary(vocabulary_file).spell,
        "string",
    )
    return sequences_df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def build_lexicon(
    docs_df: DataFrame, tokenizer_path: str, size: int = LEXICON_WORDS
) -> bytes:
    """Compile the ``size`` most frequent words and their token IDs, breaking ties by byte order."""
    vocabulary_file = _distribute_vocabulary(docs_df.sparkSession, tokenizer_path)
    partial_counts_df = map_batches(
        docs_df.select(text_or_empty().alias("text")),
        lambda batches: _count_words(_load_vocabulary(vocabulary_file), batches),
        "word binary, count long",
    )
    word_counts_df = written(
        partial_counts_df.filter(length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("total"))
    )
    # Without this filter, every task would send ``size`` words to the final top-k task.
    candidates_df = word_counts_df.filter(
        col("total") >= _find_count_threshold(word_counts_df, size)
    )
    top_words_df = candidates_df.orderBy(desc("total"), "word").limit(size)
    vocabulary = Vocabulary(tokenizer_path)
    words = top_words_df.toArrow()["word"].to_pylist()
    return compile_lexicon({word: vocabulary.merge(word) for word in words})


class Vocabulary:
    """Tokens and merge rules loaded from the JSON file of a byte-level BPE tokenizer."""

    def __init__(self, path: str) -> None:
        settings = _parse_byte_level_settings(Path(path).read_bytes())
        token_to_id = settings["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in settings["model"]["merges"]
        )
        self._merges = {
            (token_to_id[left], token_to_id[right]): (rank, token_to_id[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self._byte_ids = [token_to_id[char] for char in alphabet]
        self._special = {
            t["content"].encode(): t["id"] for t in settings["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(
            b"(%b)" % (b"|".join(longest_first) or b"(?!)")
        )
        self._splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes.update(
            (token_id, token) for token, token_id in self._special.items()
        )
        self._tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Most are a single run of letters and need no splitting."""
        is_word = pc.match_substring_regex(chunks.view(pa.string()), r"^ ?\p{L}+$")
        chunks_to_split = chunks.filter(pc.invert(is_word)).to_pylist()
        split_chunks = pa.array(
            list(map(self._words, chunks_to_split)), pa.list_(pa.binary())
        )
        unsplit_chunks = pa.ListArray.from_arrays(np.arange(len(chunks) + 1), chunks)
        indices = np.arange(len(chunks))
        indices[~is_word.to_numpy(zero_copy_only=False)] = len(chunks) + np.arange(
            len(split_chunks)
        )
        return pa.concat_arrays([unsplit_chunks, split_chunks]).take(indices)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Return a word's token IDs by applying BPE merges in rank order, leftmost first on ties.

        Candidate pairs are kept in a heap, so even a multi-megabyte word takes O(n log n) time.
        """
        if word in self._special:
            return (self._special[word],)
        get_rule = self._merges.get
        ids = [*map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(ids)))
        rules = map(get_rule, itertools.pairwise(ids))
        heap = [(*rule, pos) for pos, rule in enumerate(rules) if rule]
        heapq.heapify(heap)
        while heap:
            rank, merged_id, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_rule((ids[left], ids[right])) != (rank, merged_id):
                continue
            ids[left], ids[right] = merged_id, None
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            if rule := get_rule((ids[prev_pos[left]], merged_id)):
                heapq.heappush(heap, (*rule, prev_pos[left]))
            if rule := get_rule((merged_id, ids[successor])):
                heapq.heappush(heap, (*rule, left))
        return tuple([token_id for token_id in ids if token_id is not None])

    def spell(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to text."""
        ids, offsets = unpack_ids(sequences)
        byte_strings = concat_segments(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1)), offsets
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings.to_pylist()]
        )

    def _words(self, chunk: bytes) -> list[bytes]:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(part)
            else:
                pieces = self._splitter.pre_tokenize_str(part.decode(errors="replace"))
                words += (piece.encode() for piece, _ in pieces)
        return words


def _build_encoder(
    vocabulary: Vocabulary, lexicon: Lexicon, verify: bool
) -> Callable[[pa.Array], pa.Array]:
    encode_word = functools.lru_cache(2**18)(
        lambda word: pack_ids(vocabulary.merge(word))
    )

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        words = vocabulary.split(chunks)
        ids = lexicon.look_up(words.values)
        lexicon_misses = words.values.filter(ids.is_null()).to_pylist()
        ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(map(encode_word, lexicon_misses), pa.binary())
        )
        return concat_segments(ids, words.offsets.to_numpy())

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = encode_in_chunks(texts, encode_chunks)
        decoded = vocabulary.spell(ids) if verify else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encode_texts


def _count_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while batch_group := list(itertools.islice(batches, _SLICES_PER_COUNT_BATCH)):
        chunks = pa.chunked_array(
            [split_into_chunks(batch["text"])[0] for batch in batch_group]
        )
        distinct_chunks, counts = chunks.value_counts().flatten()
        words = vocabulary.split(distinct_chunks)
        yield pa.record_batch(
            {"word": words.values, "count": counts.take(words.value_parent_indices())}
        )


def _find_count_threshold(word_counts_df: DataFrame, size: int) -> int:
    """Return the frequency of the word at rank ``size``, using a histogram of word frequencies."""
    for frequency, num_words in (
        word_counts_df.groupBy("total").count().orderBy(desc("total")).take(size)
    ):
        size -= num_words
        if size <= 0:
            return frequency
    return 0


def _distribute_vocabulary(spark: SparkSession, tokenizer_path: str) -> str:
    content = Path(tokenizer_path).read_bytes()
    _parse_byte_level_settings(content)
    return distribute_file(spark, content, ".json")


@functools.lru_cache(1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _parse_byte_level_settings(content: bytes) -> dict:
    settings = json.loads(content)
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = [
        settings["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in settings["added_tokens"]
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return settings


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its token character: itself if visible, else a code point from U+0100 up."""
    fallback_chars = map(chr, itertools.count(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]
