import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundgauge.llm.fingerprints import (
    fingerprint_similarity,
    term_frequencies,
    weighted_fingerprints,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    collect_sorted_tuples,
)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng = random.Random(0)
    cases = {
        "scaled": ([1.0] * 20, [3.0] * 20),
        "one heavy term": ([50.0, 1.0, 1.0], [40.0, 2.0, 1.0]),
        "fractions": ([0.1, 0.7, 0.2], [0.3, 0.3, 0.4]),
        "long": tuple([rng.expovariate(0.5) for _ in range(600)] for _ in range(2)),
    }
    records = [
        (
            case_name,
            trial,
            side,
            [(f"{trial}-{term}", weight) for term, weight in enumerate(weights)],
        )
        for case_name, weight_vectors in cases.items()
        for trial in range(150)
        for side, weights in enumerate(weight_vectors)
    ]
    schema = "shape string, trial int, side int, terms array<struct<term: string, weight: double>>"
    fingerprints_df = weighted_fingerprints(
        spark.createDataFrame(records, schema), ["shape", "trial", "side"], col("terms")
    )
    pairs_df = fingerprints_df.groupBy("shape", "trial").agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias(
            "similarity"
        )
    )
    similarities = collect_sorted_tuples(pairs_df, "shape", "similarity")
    for case_name, weight_vectors in cases.items():
        jaccard = sum(map(min, *weight_vectors)) / sum(map(max, *weight_vectors))
        estimates = [
            similarity for name, similarity in similarities if name == case_name
        ]
        assert statistics.mean(estimates) == pytest.approx(jaccard, abs=0.016)
        binomial_stdev = (jaccard * (1 - jaccard) / 64) ** 0.5
        assert statistics.stdev(estimates) == pytest.approx(binomial_stdev, rel=0.25)


def test_term_frequencies_are_case_insensitive(spark):
    frequencies_df = make_documents_df(spark, [(1, "B a, b. Ä ä b")]).select(
        term_frequencies(col("text"))
    )
    assert sorted(term.weight for term in frequencies_df.first()[0]) == [1, 2, 3]


def test_fingerprints_every_edge_case_row(spark):
    fingerprints = collect_sorted_tuples(
        weighted_fingerprints(
            make_documents_df(spark, make_edge_case_documents(), clashing=True)
        )
    )
    assert sort_records(row[0] for row in fingerprints) == sort_records(
        row[0] for row in make_edge_case_documents()
    )
    assert {len(fingerprint) for _, fingerprint in fingerprints} == {512}
    by_id = dict(fingerprints)
    assert by_id[1] == by_id[5] != by_id[7]
    assert by_id[2] == by_id[3] == by_id[4] == "0" * 512
    assert (
        len({fingerprint for doc_id, fingerprint in fingerprints if doc_id == 6}) == 2
    )


def test_empty_table(spark):
    assert weighted_fingerprints(make_documents_df(spark, []), samples=4).isEmpty()
