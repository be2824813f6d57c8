import hashlib
import random
from collections import Counter

import duckdb

from fundgauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from fundgauge.llm.queries import EXACT_DUPLICATES_SQL, find_exact_duplicates
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows


def expected_dedup_rows(records):
    ids_by_text = {}
    for doc_id, text, *_ in records:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        )


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(find_exact_duplicates(spark, sample_dir), expected)


def test_misra_gries_retains_frequent_keys_within_error_bound(spark):
    keys = [0] * 400 + [1] * 260 + [2] * 40 + list(range(10, 510))
    random.Random(0).shuffle(keys)
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long").repartition(7)
    summary = dict(collect_sorted_tuples(misra_gries(keys_df, counters=4)))
    assert {0, 1} <= summary.keys() and len(summary) <= 4
    for key, count in Counter(keys).items():
        assert count - len(keys) / 5 <= summary.get(key, 0) <= count


def test_only_verified_heavy_hitters_are_broadcast(spark):
    records = [(n, b"hot" if n % 3 == 0 else b"%d" % (n // 2)) for n in range(300)]
    digests_df = spark.createDataFrame(records, "doc_id long, digest binary")
    assert collect_sorted_tuples(find_heavy_hitters(digests_df, counters=8)) == [
        (b"hot", 297, 100)
    ]


def test_deduplicates_frequent_and_rare_texts_consistently_on_edge_cases(spark):
    hot_key_records = [(n, "hot") for n in range(100, 130)] + [
        (129, "hot"),
        (None, "hot"),
    ]
    records = make_edge_case_documents() + hot_key_records + [(None, "nameless")] * 20
    docs_df = make_documents_df(spark, records, clashing=True)
    expected = sort_records(expected_dedup_rows(records))
    assert collect_sorted_tuples(mark_exact_duplicates(docs_df, counters=4)) == expected

    deduped_df = drop_exact_duplicates(docs_df, counters=4)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == sort_records(
        (r[0], "kept") for r in expected if r[3]
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
