"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row key count digest place point path group weight node home kept score Shard size ids "
    "epoch fingerprint host verdict surrogates _slice a.b"
).split()

# Tokenizer edge cases: whitespace variants, contractions, combining marks and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000.,'aAs1é\u0301Σİ漢🙂«",
    *("  ", "'ll", "aaaa", "word", "<|endoftext|>", "<|endof"),
]


def generate_edge_case_texts(count=300):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(count)
    ]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents():
    """Return records with nulls, blank and very long texts, and duplicate IDs, texts and rows."""
    return [
        (1, generate_text(1, 60), "en", "a"),
        (2, None, "en", "a"),
        (3, "", None, "b"),
        (4, " \t\n", "de", None),
        (None, generate_text(2, 40), "de", "b"),
        (None, None, None, None),
        (5, generate_text(1, 60), "en", "b"),
        (6, generate_text(3, 30), "en", "a"),
        (6, generate_text(3, 30), "en", "a"),
        (6, generate_text(4, 30), "en", "a"),
        (7, generate_text(5, 400_000), "en", "a"),
        (-8, "Ünïcödé  漢字 🙂\x00 it's", "fr", "c"),
        (2**62, "x" * 20_000, "fr", "c"),
    ]


def make_documents_df(spark, records, partitions=3, clashing=False):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) records."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )
    for name in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_records(zip(*(column.to_pylist() for column in table.columns)))


def sort_records(records):
    return sorted(records, key=repr)
