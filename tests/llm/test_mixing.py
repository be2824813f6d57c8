from collections import Counter

import pytest

from fundgauge.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_to_weights
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)

LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixtureLevel("source")]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [20, 30, 30]),
        (400, [100, 40, 260]),
        (1000, [560, 40, 400]),
        (9999, [2000, 40, 400]),
    ],
    ids=[
        "by weight",
        "to the sibling first",
        "then to the parent's sibling",
        "all there is",
    ],
)
def test_redistributes_unused_budget(spark, total, expected):
    token_counts = [
        (["de", "a"], 1000),
        (["en", "a"], 20),
        (["en", "b"], 200),
        (["xx", "a"], 500),
    ]
    leaves_df = spark.createDataFrame(token_counts, "path array<string>, supply long")
    budgets = collect_sorted_tuples(
        allocate_leaf_budgets(leaves_df, LEVELS, total, max_epochs=2), "path", "budget"
    )
    assert [budget for _, budget in budgets] == expected


def test_samples_full_epochs_then_seeded_partial_epoch_per_leaf(spark):
    leaves = (
        [("de", "a")] * 100
        + [("en", "a")] * 2
        + [("en", "b")] * 20
        + [("xx", "a")] * 50
    )
    records = [(n, generate_text(n, 10), *leaf) for n, leaf in enumerate(leaves)]

    def sample_mixture(total_tokens, seed=0, partitions=3):
        docs_df = make_documents_df(spark, records, partitions)
        return collect_sorted_tuples(
            mix_to_weights(docs_df, LEVELS, total_tokens, seed=seed), "doc_id", "epoch"
        )

    sampled_rows = sample_mixture(404)
    assert Counter((*leaves[doc_id], epoch) for doc_id, epoch in sampled_rows) == {
        ("de", "a", 0): 11,
        ("en", "a", 0): 2,
        ("en", "a", 1): 2,
        ("en", "b", 0): 20,
        ("en", "b", 1): 7,
    }
    assert set(sampled_rows) < set(sample_mixture(480, partitions=5))
    assert sampled_rows != sample_mixture(404, seed=1)


def test_mixes_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents(), clashing=True)
    mixed_df = mix_to_weights(docs_df, LEVELS, total_tokens=10**9)
    leaves_with_tokens = {
        record[2:] for record in make_edge_case_documents() if (record[1] or "").strip()
    }
    eligible_records = [
        record
        for record in make_edge_case_documents()
        if record[2:] in leaves_with_tokens
    ]
    expected = sort_records(
        (record[0], epoch, "path") for record in eligible_records for epoch in (0, 1)
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch", "path") == expected


def test_null_group_uses_default_weight(spark):
    records = [(n, "word", "en" if n < 50 else None, None) for n in range(100)]
    mixed_df = mix_to_weights(
        make_documents_df(spark, records), LEVELS, total_tokens=40
    )
    assert Counter(collect_sorted_tuples(mixed_df, "lang")) == {
        ("en",): 30,
        (None,): 10,
    }


def test_empty_table(spark):
    assert mix_to_weights(make_documents_df(spark, []), LEVELS).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
