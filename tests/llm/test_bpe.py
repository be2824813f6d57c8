import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundgauge.llm import bpe
from fundgauge.llm.chunks import split_into_chunks, pack_ids, resolve_tokenizer_path
from fundgauge.llm.documents import read_documents
from fundgauge.llm.recipe import BYTE_TOKENIZER, WORD_TOKENIZER
from fundgauge.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    generate_edge_case_texts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary(path)


def build_lexicon(content, directory):
    (directory / "lexicon").write_bytes(content)
    return Lexicon(str(directory / "lexicon"))


def encode_with_merges(vocabulary, text):
    words = vocabulary.split(split_into_chunks(pa.array([text]))[0]).values.to_pylist()
    return [token_id for word in words for token_id in vocabulary.merge(word)]


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, sample_dir, path, library
):
    sample = collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")[
        :200
    ]
    records = (
        sample
        + make_edge_case_documents()
        + list(enumerate(generate_edge_case_texts()))
    )
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, records, clashing=True), path), path
    )
    texts = [record[1] or "" for record in records]
    expected = (
        (record[0], pack_ids(encoding.ids), len(encoding.ids), text)
        for record, text, encoding in zip(records, texts, library.encode_batch(texts))
    )
    assert collect_sorted_tuples(
        decoded_df, "doc_id", "ids", "n_tokens", "decoded"
    ) == sort_records(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_chunked_encoding_matches_reference_tokenizer(vocabulary, library, text):
    assert encode_with_merges(vocabulary, text) == library.encode(text).ids


def test_unicode_letter_classification_matches_reference_tokenizer(vocabulary, library):
    chars = (chr(code_point) for code_point in range(0x21, sys.maxunicode + 1, 7))
    text = "".join(f" a{char}" for char in chars if char.isprintable())
    assert encode_with_merges(vocabulary, text) == library.encode(text).ids


def test_decoding_malformed_sequences_matches_reference_tokenizer(spark, path, library):
    sequences = [[], [50256, 64], [127], [64, 158, 224, 65], [64, 99_999, 65]]
    rows = [(index, pack_ids(ids)) for index, ids in enumerate(sequences)] + [(5, None)]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "number int, ids binary"), path)
    expected = library.decode_batch([*sequences, []], skip_special_tokens=False)
    assert collect_sorted_tuples(decoded_df, "number", "decoded") == list(
        enumerate(expected)
    )


def test_lexicon_contains_most_frequent_words(spark, path, library, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, " rare often often, often,"), (2, " often")]
    )
    lexicon = build_lexicon(bpe.build_lexicon(docs_df, path, size=2), tmp_path)
    actual = lexicon.look_up(pa.array([b" often", b",", b" rare"])).to_pylist()
    assert actual == [
        pack_ids(library.encode(" often").ids),
        pack_ids(library.encode(",").ids),
        None,
    ]


def test_lexicon_shares_suffixes_and_accepts_only_known_words(tmp_path):
    entries = {b"talk": (1,), b"talking": (1, 9), b"walk": (2,), b"walking": (2, 9)}
    lexicon = build_lexicon(compile_lexicon(entries), tmp_path)
    assert len(lexicon.arcs) == len("tw") + len("alking") + 2
    words = [*entries, b"", b"tal", b"talki", b"talkings", b"\xff", b"alk"]
    expected = [pack_ids(entries[word]) if word in entries else None for word in words]
    assert lexicon.look_up(pa.array(words)).to_pylist() == expected


def test_empty_table_and_empty_lexicon(spark, path, library):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).isEmpty()
    docs_df = make_documents_df(spark, [(1, "unseen words"), (2, None)], partitions=8)
    encoded_df = bpe.encode(docs_df, path, compile_lexicon({}))
    expected = [(1, pack_ids(library.encode("unseen words").ids)), (2, b"")]
    assert collect_sorted_tuples(encoded_df, "doc_id", "ids") == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))
