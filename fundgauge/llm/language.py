"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of one to three characters, taken from lowercased, space-padded words. A document
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, sort_array, struct

from fundgauge.llm.documents import wrap_rows, text_or_empty, unwrap_rows
from fundgauge.llm.workers import make_batch_udf, map_batches
from fundgauge.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# Number of n-grams in a language profile and in a document profile.
PROFILE_SIZE = 500
DOCUMENT_PROFILE_SIZE = 300

# Limits the size of the broadcast profiles. More distinct labels than this raise an error.
MAX_LANGUAGES = 256

# Prose in a known language scores far above this; text in an unknown script scores nearly zero.
MIN_SCORE = 0.1

Profiles = dict[str, list[str]]

# Each n-gram is encoded as a single integer, with this many bits per character.
_CHAR_BITS = 21
_SPACE = ord(" ")

# Long texts are processed in windows of this many characters to limit memory usage.
_WINDOW_CHARS = 2**20


def learn_profiles(labelled_docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Return the most frequent n-grams per ``lang``, breaking ties by length and code points.

    Rows with no label or no letters are ignored; duplicate rows are counted each time.
    """
    examples = labelled_docs.select("lang", "text").dropna()
    counts = (
        map_batches(
            examples, _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    profiles = (
        top_n_per_group(counts, ["lang"], [desc("count"), "gram"], size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    return {
        language: [_decode_ngram(gram) for gram in grams]
        for language, grams in profiles
    }


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based on the full text, replacing columns of the same name.

    The score is one minus the out-of-place distance normalised by its maximum. Ties are broken
    alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or if
    there are no profiles. Rows are classified independently, without a shuffle.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    classify = make_batch_udf(
        docs.sparkSession,
        lambda: _build_classifier(profiles_bc.value),
        "lang_pred string, score double",
    )
    return unwrap_rows(
        wrap_rows(docs, verdict=classify(text_or_empty())),
        lang_pred=col("verdict.lang_pred"),
        score=col("verdict.score"),
    )


def filter_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows in one of the profiled languages, filling a null ``lang`` with the prediction."""
    scored = identify_languages(wrap_rows(docs, text=col("text")), profiles)
    identified = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return unwrap_rows(identified.select(labelled_row.alias("row")))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            grams, counts = _count_ngrams(" ".join(texts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )


def _build_classifier(profiles: Profiles) -> Callable[[pa.Array], pa.Array]:
    languages = sorted(profiles)
    encoded_profiles = [
        [_encode_ngram(gram) for gram in profiles[language]] for language in languages
    ]
    penalty = max([DOCUMENT_PROFILE_SIZE, *map(len, encoded_profiles)])
    vocab = np.array(sorted({np.iinfo(np.int64).max}.union(*encoded_profiles)))
    ranks = np.full((len(vocab), len(languages)), -1, np.int32)
    for column, grams in enumerate(encoded_profiles):
        ranks[vocab.searchsorted(grams), column] = np.arange(len(grams))

    def classify(text: str) -> tuple[str, float]:
        grams, counts = _count_ngrams(text)
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0
        top_grams = grams[np.argsort(-counts, kind="stable")[:DOCUMENT_PROFILE_SIZE]]
        indices = vocab.searchsorted(top_grams)
        language_ranks = ranks[np.where(vocab[indices] == top_grams, indices, -1)]
        out_of_place = np.abs(language_ranks - np.arange(len(top_grams))[:, None])
        distances = np.where(language_ranks < 0, penalty, out_of_place).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(top_grams)
        )

    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    return lambda texts: pa.array(list(map(classify, texts.to_pylist())), result_type)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    if not any(map(str.isalpha, text)):
        text = ""
    chars = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    in_word = chars != _SPACE
    chars = np.append(
        chars[np.append(True, in_word[1:] | in_word[:-1])], np.uint32(_SPACE)
    )
    grams, counts = _count_window_ngrams(chars[: _WINDOW_CHARS + 2])
    for start in range(_WINDOW_CHARS, len(chars) - 2, _WINDOW_CHARS):
        window_grams, window_counts = _count_window_ngrams(
            chars[start : start + _WINDOW_CHARS + 2]
        )
        grams, inverse = np.unique(np.append(grams, window_grams), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, window_counts)).astype(np.int64)
    return grams, counts


def _count_window_ngrams(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters."""
    first = chars[:-2].astype(np.int64)
    second = chars[1:-1]
    third = chars[2:]
    bigrams = first << _CHAR_BITS | second
    trigrams = (bigrams << _CHAR_BITS | third)[second != _SPACE]
    return np.unique(
        np.concatenate([first[first != _SPACE], bigrams, trigrams]), return_counts=True
    )


@functools.cache
def _build_case_fold_table() -> np.ndarray:
    """Build a table that lowercases letters and combining marks and maps the rest to a space."""
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.uint32)


def _encode_ngram(gram: str) -> int:
    return functools.reduce(
        lambda number, char: number << _CHAR_BITS | ord(char), gram, 0
    )


def _decode_ngram(number: int) -> str:
    prefix, code_point = divmod(number, 2**_CHAR_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(code_point)
