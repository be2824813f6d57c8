import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fundgauge.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from fundgauge.llm.queries import NEAR_DUPLICATES_SQL, find_near_duplicates
from fundgauge.llm.sketches import (
    SimilarityConfig,
    estimated_similarities,
    estimated_similarity,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def expected_dedup_rows(records, threshold_pct):
    shingle_sets = []
    for _, text, *_ in records:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    clusters = [{index} for index in range(len(records))]
    for a, b in itertools.combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_cluster = clusters[a] | clusters[b]
            for index in merged_cluster:
                clusters[index] = merged_cluster
    for (doc_id, *_), shingles, cluster in zip(records, shingle_sets, clusters):
        min_doc_id = min(
            (records[n][0] for n in cluster if records[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(find_near_duplicates(spark, sample_dir), expected)


def test_clusters_stay_connected_across_buckets(spark):
    variants = [
        apply_random_edits(generate_text(10, 150), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    base_words = generate_text(11, 400).split()
    sliding_windows = [
        " ".join(base_words[start : start + 104]) for start in range(0, 290, 8)
    ]
    at_threshold = [generate_text(12, num_words) for num_words in (104, 89)] + [
        generate_text(13, n) for n in (104, 88)
    ]
    short_texts = ["One Two", "one\ttwo ", "one two three", "Ä b", "ä b", "one\xa0two"]
    texts = (
        variants + sliding_windows + at_threshold + short_texts + [variants[0]] * 100
    )
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    records = (
        make_edge_case_documents()
        + list(zip(ids, texts))
        + [(None, sliding_windows[0])]
    )

    docs_df = make_documents_df(spark, records, clashing=True)
    marked_df = mark_near_duplicates(docs_df, SimilarityConfig(85), home_shingles=2000)
    assert collect_sorted_tuples(marked_df) == sort_records(
        expected_dedup_rows(records, 85)
    )


def test_keeps_one_row_per_cluster(spark):
    records = [
        *make_edge_case_documents(),
        (0, apply_random_edits(generate_text(1, 60), 0, 1)),
        (None, generate_text(2, 41)),
    ]
    docs_df = make_documents_df(spark, records, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [0, 2, 3, 4, None, None, 6, 6, 7, -8, 2**62]
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_records(
        (doc_id,) for doc_id in expected
    )


@pytest.mark.parametrize("shared", [0, 100, 170])
def test_signature_similarity_estimate_is_unbiased(spark, shared):
    pairs = []
    for trial in range(200):
        words = [f"{trial}-{index}" for index in range(204)]
        num_words = (200 + shared) // 2 + 4
        texts = pa.array([" ".join(words[:num_words]), " ".join(words[-num_words:])])
        pairs.append(SimilarityConfig().sketch(texts).field("signature").to_pylist())
    estimates = [
        estimated_similarities(np.array(a), np.array([b]))[0] for a, b in pairs
    ]
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.01)
    assert np.std(estimates) < 0.05

    signatures_df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    spark_estimates = signatures_df.select(
        estimated_similarity(col("a"), col("b"))
    ).collect()
    assert [row[0] for row in spark_estimates] == pytest.approx(estimates)


def test_empty_table(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).isEmpty()
