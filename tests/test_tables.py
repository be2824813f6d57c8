from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

from fundgauge.session import get_checkpoint_dir
from fundgauge.sources import tables
from fundgauge.sources.bookmarks import Bookmark
from fundgauge.sources.tables import PartitionLayout, Table
from fundgauge.sources.warehouse import Warehouse, read_table
from tests.support import make_arrow_table, make_quote

SCHEMA = "id bigint, note string"
DATED_SCHEMA = "id bigint, day date, note string"


@pytest.fixture
def notes(spark):
    return lambda start, end, note: spark.range(start, end).withColumn(
        "note", lit(note)
    )


def read_concatenated_notes(table):
    return "".join(
        row.note for row in table.read().orderBy(*table.keys or ["id"]).collect()
    )


def test_appends_retain_seed_data_until_table_is_replaced(spark, notes, tmp_path):
    notes(0, 2, "s").write.parquet(f"{tmp_path}/seed")
    table = Table(spark, f"{tmp_path}/t", SCHEMA, seed=f"{tmp_path}/seed")
    assert table.append(notes(2, 3, "a")).count() == 1
    assert (
        read_concatenated_notes(table),
        read_concatenated_notes(table.without_seed()),
    ) == ("ssa", "a")

    snapshot_df = table.read()
    table.replace(notes(0, 1, "r"))
    assert (read_concatenated_notes(table), snapshot_df.count()) == ("r", 3)
    assert [Path(path).name.split(".")[1] for path in table.obsolete_folders()] == [
        "part"
    ]


def test_tagged_append_is_idempotent(spark, notes, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    row_counts = [
        table.append(notes(0, 1, "a"), tag).count() for tag in ("x.1", "x.1", "x.11")
    ]
    assert (row_counts, read_concatenated_notes(table)) == ([1, 0, 1], "aa")


@pytest.mark.parametrize("change", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, notes, tmp_path, change
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(notes(0, 2, "a"))
    failing_df = notes(0, 100, "b").filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        change(table, failing_df, "load")
    assert read_concatenated_notes(table) == "aa"
    assert change(table, notes(5, 6, "c"), "load").count() == 1


def test_upserts_write_only_incoming_rows_and_are_compacted_periodically(
    spark, notes, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERTS", 2)
    table = Table(spark, str(tmp_path), SCHEMA, keys=("id",))
    batches = [(0, 4, "z"), (1, 3, "y"), (2, 5, "x"), (0, 1, "w")]
    states = [
        (table.upsert(notes(*batch)).count(), read_concatenated_notes(table))
        for batch in batches
    ]
    assert states == [(4, "zzzz"), (2, "zyyz"), (3, "zyxxx"), (1, "wyxxx")]
    assert len(table.obsolete_folders()) == 3


@pytest.fixture
def days(spark):
    def make_dated_notes(note, *years):
        return spark.createDataFrame(
            [(1, date(y, 6, 1), note) for y in years], DATED_SCHEMA
        )

    return make_dated_notes


@pytest.fixture
def dated(spark, tmp_path):
    layout = PartitionLayout("day", months=12, hashed_by="id")
    return Table(
        spark, f"{tmp_path}/t", DATED_SCHEMA, ("id", "day"), f"{tmp_path}/seed", layout
    )


def test_partitioned_table_scans_only_requested_years(dated, days, tmp_path):
    days("s", 2021, 2022).write.parquet(dated.seed)
    dated.upsert(days("a", 2022, 2023, 2024))
    dated.upsert(days("b"))
    dated.upsert(days("c", 2024))
    assert read_concatenated_notes(dated) == "saac"

    # Deliberately corrupt the 2023 partition so that reads fail unless it is pruned.
    (path,) = tmp_path.glob("t/*/partition=2023*/*.parquet")
    path.write_bytes(b"damaged")
    assert sorted(
        row.note for row in dated.read_near(days("", 2021, 2024)).collect()
    ) == ["c", "s"]
    assert [row.note for row in dated.read_since(date(2024, 2, 1)).collect()] == ["c"]


def test_only_partitions_over_upsert_limit_are_compacted(
    dated, days, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERTS", 2)
    for note, *years in [
        ("a", 2022, 2023, 2024),
        ("b", 2023, 2024),
        ("c", 2024),
        ("d", 2025),
    ]:
        dated.upsert(days(note, *years))
    assert [path.name[10:14] for path in tmp_path.glob("t/*.fold.*/partition=*")] == [
        "2024"
    ]
    assert read_concatenated_notes(dated) == "abcd"
    assert [
        int(Path(path).name.split(".")[0]) for path in dated.obsolete_folders()
    ] == [3]


def test_bookmark_returns_file_until_advanced_and_again_after_rewrite(spark, tmp_path):
    def make_bookmark(num_quotes=0):
        if num_quotes:
            prices = make_arrow_table(
                "raw_fund_prices", [make_quote("A", "2024-01-02", 1)] * num_quotes
            )
            pq.write_table(prices, tmp_path / "raw_fund_prices.parquet")
        return Bookmark(Warehouse.at(spark, str(tmp_path)), "raw_fund_prices", "reader")

    assert not make_bookmark().has_news
    assert make_bookmark(num_quotes=1).rows.count() == make_bookmark().rows.count() == 1
    make_bookmark().advance()
    assert (make_bookmark().rows.count(), make_bookmark(num_quotes=2).rows.count()) == (
        0,
        2,
    )


def test_new_warehouse_is_empty_but_missing_input_raises(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "raw_fund_prices").count() == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "price_pages")
    with pytest.raises(FileNotFoundError):
        Warehouse.at(spark, f"{tmp_path}/mistyped")


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
