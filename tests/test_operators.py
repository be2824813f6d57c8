import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id, when

from fundgauge.operators import checks
from fundgauge.operators.changes import detect_value_changes
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.membership import bloom_filter_by_keys
from fundgauge.operators.neighbours import find_nearest_neighbours
from fundgauge.operators.ordering import with_rank
from fundgauge.operators.skew import (
    aggregate_in_chunks,
    salted_join,
    split_small_scan_without_shuffle,
    repartition_small_scan,
)
from fundgauge.operators.substrings import (
    LONG_PATTERN_LENGTH,
    SECTION_LENGTH,
    find_substring_matches,
)
from tests import brute_force
from tests.support import assert_same_rows, rows, collect_as_strings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(450).select(
        (col("id") % 400).alias("key"), col("id").alias("found")
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], how, rows_per_slice=50)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_on_a_cluster
):
    joined_df = salted_join(
        skewed, spark.range(500).toDF("key"), ["key"], ["id"], rows_per_slice=50
    )
    partition_ids = [
        row["task"]
        for row in rows(joined_df.withColumn("task", spark_partition_id()))
        if not row["key"]
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], ["id"], "full")


def test_chunk_size_is_bounded_for_duplicate_rows(spark, skewed, tmp_path, monkeypatch):
    def collect_partition_ids(chunked_df):
        tagged_df = chunked_df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy("key").agg(collect_list("task"))

    monkeypatch.setattr("fundgauge.operators.skew.ROWS_PER_PORTION", 200)
    skewed.select("key").coalesce(1).write.parquet(f"{tmp_path}/t")
    scan_df = repartition_small_scan(spark.read.parquet(f"{tmp_path}/t"), task_bytes=1)
    actual = aggregate_in_chunks(scan_df, [col("key")], collect_partition_ids).collect()
    expected = dict(scan_df.groupBy("key").count().collect())
    assert (
        len(actual) == len(expected)
        and {key: len(tasks) for key, tasks in actual} == expected
    )
    row_counts = Counter(
        (key in (0, None), task) for key, tasks in actual for task in tasks
    )
    assert max(row_counts.values()) < 400


def test_small_scan_of_identical_rows_is_repartitioned_evenly(spark, tmp_path):
    spark.range(8_000, numPartitions=1).select(lit("same")).write.parquet(
        f"{tmp_path}/t"
    )
    scan_df = spark.read.parquet(f"{tmp_path}/t")
    assert repartition_small_scan(scan_df) is scan_df
    tasks_df = repartition_small_scan(scan_df, task_bytes=1).select(
        spark_partition_id().alias("task")
    )
    sizes = [size for _, size in tasks_df.groupBy("task").count().collect()]
    assert (
        sum(sizes) == 8_000
        and max(sizes) < 1.5 * 8_000 / spark.sparkContext.defaultParallelism
    )


def test_small_scan_split_preserves_rows_without_shuffle(spark, tmp_path):
    spark.range(8_000, numPartitions=1).write.parquet(f"{tmp_path}/t")
    scan_df = spark.read.parquet(f"{tmp_path}/t")
    assert split_small_scan_without_shuffle(scan_df) is scan_df
    split_df = split_small_scan_without_shuffle(scan_df, task_bytes=1)
    ids, partition_ids = zip(*split_df.select("id", spark_partition_id()).collect())
    assert sorted(ids) == list(range(8_000))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    assert "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()


def test_ranks_are_exact_across_ranges(skewed, as_on_a_cluster):
    ranked_rows = rows(
        with_rank(skewed.withColumn("side", col("id") < 5_000), ["side"], "key", ["id"])
    )
    assert len(ranked_rows) == 6_000
    for group in brute_force.group_records(ranked_rows, "side").values():
        values = sorted(
            (row["key"] for row in group if row["key"] is not None), reverse=True
        )
        for row in group:
            is_ranked = row["key"] is not None
            expected = (
                (values.index(row["key"]) + 1, len(values))
                if is_ranked
                else (None, None)
            )
            assert (row["rank"], row["ranked_count"]) == expected


@pytest.mark.parametrize("max_window_rows", [100, 10_000])
def test_detects_value_changes_in_long_and_short_histories(
    spark, as_on_a_cluster, max_window_rows
):
    rng = random.Random(2)
    lengths = {0: 3_000, 1: 101, 2: 100, 3: 2, 4: 1}
    histories = {
        key: rng.choices([None, 1, 2], [1, 1, 8], k=lengths[key]) for key in lengths
    }
    histories[5] = [7] * 2_000
    expected = []
    for key, values in histories.items():
        run_starts = [
            next(run) for _, run in groupby(range(len(values)), values.__getitem__)
        ]
        expected += [
            {
                "key": key,
                "at": start,
                "value": values[start],
                "change_no": change_no,
                "until": end,
            }
            for change_no, (start, end) in enumerate(
                zip(run_starts, [*run_starts[1:], None]), 1
            )
        ]
    records = [
        (key, *entry) for key in histories for entry in enumerate(histories[key])
    ]
    df = spark.createDataFrame(records, "key int, at int, value int")
    assert_same_rows(
        detect_value_changes(df, ["key"], "at", "value", max_window_rows), expected
    )


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(400), 400)
    edges = list(zip(shuffled, shuffled[1:])) + [
        (node, node + 1) for node in range(500, 800)
    ]
    edges += [(1_500, node) for node in range(1_000, 2_000)]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(220)
    ]
    actual_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = brute_force.label_connected_components(edges)
    assert_same_rows(
        actual_df,
        [{"node": n, "root": root} for n, root in expected.items() if n != root],
    )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(5)

    def make_random_string(length):
        return "".join(rng.choices("aab😀\n?", k=length))

    texts = [
        (key, make_random_string(rng.choice([0, 3, 20, 120])))
        for key in range(60)
        for _ in range(2)
    ]
    patterns = {make_random_string(length) for length in range(1, 9) for _ in range(30)}
    patterns |= {
        text[7 : 7 + size] + suffix
        for _, text in texts
        for size in (15, 16, 99)
        for suffix in ("", "b")
    }
    patterns.discard("")
    actual_df = find_substring_matches(
        spark.createDataFrame([(pattern,) for pattern in patterns], "needle string"),
        spark.createDataFrame([*texts, (99, None)], "key int, text string"),
        limit=4,
    )
    expected = [
        {"needle": pattern, "key": key, "place": rank}
        for pattern in patterns
        for rank, key in enumerate(
            sorted({key for key, text in texts if pattern in text})[:4], 1
        )
    ]
    assert_same_rows(actual_df, expected)


def test_patterns_match_across_section_boundaries_in_long_text(spark):
    rng = random.Random(8)
    full_text = "".join(rng.choices("abcdefя😀", k=2 * SECTION_LENGTH))
    ends = [
        SECTION_LENGTH,
        SECTION_LENGTH + 1,
        2 * SECTION_LENGTH - LONG_PATTERN_LENGTH + 1,
        len(full_text),
    ]
    texts = [(key, full_text[:end]) for key, end in enumerate(ends)]
    sizes = (
        9,
        LONG_PATTERN_LENGTH - 1,
        LONG_PATTERN_LENGTH,
        LONG_PATTERN_LENGTH + 2,
        SECTION_LENGTH + 1,
    )
    patterns = {
        full_text[start : start + size]
        for start in range(len(full_text))
        for size in sizes
    }
    actual_df = find_substring_matches(
        spark.createDataFrame(
            [(pattern,) for pattern in {*patterns, full_text + "a"}], "needle string"
        ),
        spark.createDataFrame(texts, "key int, text string"),
        limit=len(texts),
    )
    expected = [
        (pattern, key) for pattern in patterns for key, text in texts if pattern in text
    ]
    assert sorted(map(tuple, actual_df.drop("place").collect())) == sorted(expected)


def test_nearest_neighbours_have_high_recall_with_many_duplicates(spark):
    points = np.random.default_rng(0).normal(size=(4_500, 11))
    points[:1_500] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "key int, vector array<double>"
    )
    actual = (
        find_nearest_neighbours(vectors_df.checkpoint(), 5)
        .toPandas()
        .sort_values(["key", "place"])
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * len(points)
    assert not actual.duplicated(["key", "neighbour"]).any()
    assert np.allclose(actual["similarity"], scores[actual["key"], actual["neighbour"]])
    fifth_best = np.sort(scores, axis=1)[:, -5]
    assert (actual["similarity"] >= fifth_best[actual["key"]] - 0.01).mean() > 0.97


def test_quality_checks_detect_and_count_violations(spark):
    records = [
        ("a", 1),
        ("a", None),
        ("b", 2),
        ("b", 3),
        ("b", 4),
        (None, 5),
        (None, 6),
    ]
    child_df = spark.createDataFrame(records, "key string, x int")
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert checks.find_null_rows(child_df, "x").count() == 1
    assert sorted(
        collect_as_strings(checks.find_duplicate_keys(child_df, ["key"]))
    ) == [("a", "2"), ("b", "3")]
    assert checks.find_orphan_rows(child_df, parent_df, "key").count() == 3
    assert collect_as_strings(
        checks.count_failures(
            child_df, "key", ["key", "x"], unique=True, parent=parent_df
        )
    ) == [
        ("key", "not_null", "2"),
        ("x", "not_null", "1"),
        ("key", "unique", "2"),
        ("key", "relationships", "3"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_by_keys(
        spark.range(1_000_000), spark.range(0, 1_000_000, 4), ["id"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert true_positives == 250_000 and false_positives < 100
