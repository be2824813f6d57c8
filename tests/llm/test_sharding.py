import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, when

from fundgauge.llm.quantiles import weighted_quantiles
from fundgauge.llm.sharding import assign_kd_shards
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    collect_sorted_tuples,
)
from tests.support import rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in rows(sharded_df):
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_split_points_are_exact_weighted_quantiles(spark):
    rng = random.Random(0)
    keys = {
        "spread": [rng.getrandbits(62) for _ in range(500)],
        "nested": [2**power for power in range(62)],
        "tied": [5] * 40 + [6] * 40,
    }
    records = [(group, key, rng.randrange(4)) for group in keys for key in keys[group]]
    targets = {"spread": 300, "nested": 3, "tied": 1}
    quantiles_df = weighted_quantiles(
        spark.createDataFrame(records, "group string, key long, weight long"),
        spark.createDataFrame(
            [(*entry, 0, 2**62) for entry in targets.items()],
            "group string, target long, low long, high long",
        ),
    )
    for group, split_point in collect_sorted_tuples(quantiles_df, "group", "cut"):
        weighted_keys = sorted(record[1:] for record in records if record[0] == group)
        cumulative_weights = itertools.accumulate(weight for _, weight in weighted_keys)
        target = targets.pop(group)
        assert split_point == next(
            key
            for (key, _), total in zip(weighted_keys, cumulative_weights)
            if total >= target
        )
    assert not targets


def test_shards_are_balanced_despite_source_and_text_skew(spark):
    rng = random.Random(0)
    records = [
        (n, f"{n // 2} " + "x" * (n // 2 % 20), "en", f"s{n % 4 // 3}")
        for n in range(900)
    ]
    records += [
        (n, "hot text", rng.choice(["en", "de"]), "s0") for n in range(900, 1400)
    ]
    records += [(1400, "x" * 100, "de", "s1")]
    shards = group_by_shard(
        assign_kd_shards(
            make_documents_df(spark, records), ["lang", "source"], shards=5
        )
    )

    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(5)]
    assert sum(sizes) == sum(len(record[1]) + 16 for record in records)
    assert all(abs(size - sum(sizes) / 5) <= 116 for size in sizes)
    text_shard_pairs = {
        (row["text"], shard) for shard in shards for row in shards[shard]
    }
    texts = [text for text, _ in text_shard_pairs]
    assert {text for text in texts if texts.count(text) > 1} == {"hot text"}


def test_partitions_grid_into_quadrants(spark):
    docs_df = make_documents_df(spark, [(n, f"{n:04d}") for n in range(256)])
    x_col = col("doc_id") % 16
    y_col = floor(col("doc_id") / 16) * 1000
    shards = group_by_shard(
        assign_kd_shards(docs_df, [x_col, y_col], target_bytes=64 * 20)
    )
    quadrants_per_shard = [
        {(r["doc_id"] % 16 // 8, r["doc_id"] // 128) for r in shard_rows}
        for shard_rows in shards.values()
    ]
    assert [len(quadrants) for quadrants in quadrants_per_shard] == [1, 1, 1, 1]


def test_assigns_slot_to_every_edge_case_row(spark):
    doc_id_with_nan = when(col("doc_id") == 1, float("nan")).otherwise(col("doc_id"))
    docs_df = make_documents_df(spark, make_edge_case_documents(), clashing=True)
    sharded_df = assign_kd_shards(
        docs_df, ["lang", doc_id_with_nan, lit(None)], shards=2
    )
    assigned_rows = [
        row for shard_rows in group_by_shard(sharded_df).values() for row in shard_rows
    ]
    expected = (
        (r[0], r[1], len((r[1] or "").encode()) + 16, "a.b")
        for r in make_edge_case_documents()
    )
    assert sort_records(
        (r["doc_id"], r["text"], r["size"], r["a.b"]) for r in assigned_rows
    ) == sort_records(expected)


def test_empty_table(spark):
    assert assign_kd_shards(make_documents_df(spark, []), ["lang"], shards=2).isEmpty()


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_valid_sizing_option(spark, sizes):
    with pytest.raises(ValueError):
        assign_kd_shards(make_documents_df(spark, []), ["lang"], **sizes)
