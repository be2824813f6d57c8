"""Parquet tables with atomic commits.

Spark's save modes are not safe for jobs that may fail at any point: ``overwrite`` deletes the old
rows first and ``append`` can leave a partial write. Here each commit is written to a hidden
directory and then renamed to ``<number>.<kind>.<tag>``, which is atomic on HDFS, local disks and
hierarchical cloud stores. Nothing is deleted, so a running reader keeps a consistent snapshot.
A table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Callable, Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    substring_index,
    unix_millis,
    year,
)

from fundgauge.operators.latest import latest_per_key
from fundgauge.session import get_shuffle_partitions
from fundgauge.sources import folders

# A partition with this many upserts is compacted before the next one, which keeps reads cheap.
MAX_UPSERTS = 16

# Cap on the bucket count, which a full write takes from the session's shuffle partition count.
MAX_BUCKETS = 256

APPENDED_PATTERN = "*.part.*"

_COMMIT_PATTERN = re.compile(r"(?P<number>\d+)\.(?P<kind>full|part|fold)\.(?P<tag>.*)")
_PARTITION_PATTERN = re.compile(r"partition=(?P<period>\d+)_\d+_of_(?P<buckets>\d+)")
_PENDING_PREFIX = "_pending-"


@dataclasses.dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by date period and hash bucket. The period length ``months`` must divide 12."""

    dated_by: str
    months: int
    hashed_by: str

    def period(self, day: date) -> int:
        """Return the year and first month of the period containing ``day``, e.g. 202407."""
        return day.year * 100 + day.month - (day.month - 1) % self.months

    def partition(self, num_buckets: int) -> Column:
        """Return a column with each row's partition value, e.g. 202407_3_of_8."""
        month = F.month(self.dated_by)
        period = year(self.dated_by) * 100 + month - (month - 1) % self.months
        bucket = pmod(F.hash(self.hashed_by), num_buckets)
        return concat_ws("_", period, bucket, lit(f"of_{num_buckets}")).alias(
            "partition"
        )


@dataclasses.dataclass(frozen=True)
class Table:
    """A directory of commits, read as the latest ``full`` commit plus every later ``part`` commit.

    ``seed`` is an existing Parquet file or directory with the table's initial rows. It is read in
    place and never modified. ``keys`` identify a row for upserts. A ``layout`` on those keys
    partitions every commit, so that reads and upserts can prune partitions. A ``fold`` commit is a
    compaction: it supersedes all earlier commits for the partitions it contains.

    A commit may carry a ``tag`` that identifies its input. A second commit with the same tag is
    skipped, which makes reruns and replayed micro-batches idempotent.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: tuple[str, ...] = ()
    seed: str | None = None
    layout: PartitionLayout | None = None

    def exists(self) -> bool:
        """Return whether the table has a seed or at least one commit."""
        return bool(self._changes()) or self._has_seed()

    def tags(self) -> list[str]:
        """Return the tags of all completed commits, oldest first."""
        return [commit["tag"] for commit in self._changes()]

    def version(self) -> str:
        """Return a snapshot ID that changes with each commit and each file added to the seed."""
        seed_fingerprint = (
            folders.fingerprint(self.spark, self.seed) if self.seed else ""
        )
        return f"{seed_fingerprint}-{_last_commit_number(self._changes())}"

    def without_seed(self) -> Table:
        """Return a view of this table that excludes the seed."""
        return dataclasses.replace(self, seed=None)

    def read(self) -> DataFrame:
        """Read the current snapshot, which later commits do not affect."""
        return self._merged(self._layers().values())

    def read_since(self, day: date) -> DataFrame:
        """Read the current rows dated on or after ``day``, pruning earlier partitions."""
        min_period = self.layout.period(day)
        recent_df = self._read_some(
            lambda partition: int(partition["period"]) >= min_period
        )
        return recent_df.filter(col(self.layout.dated_by) >= day)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that the rows of ``df`` map to."""
        partition_rows = (
            df.select(self.layout.partition(self._buckets())).distinct().collect()
        )
        partition_names = {f"partition={name}" for (name,) in partition_rows}
        return self._read_some(lambda partition: partition.string in partition_names)

    def read_tagged(self, tags: Collection[str]) -> DataFrame:
        """Read the rows committed with any of ``tags``."""
        return self._scan(
            [self._folder(c) for c in self._changes() if c["tag"] in tags]
        )

    def files(self) -> dict[str, str]:
        """Return the current file paths, keyed by a fingerprint that changes on rewrite."""
        paths = list(map(unquote, self.read().inputFiles()))
        files_df = self.spark.read.format("binaryFile").load(paths)
        fingerprint = concat_ws(" ", "length", unix_millis("modificationTime"), "path")
        return dict(files_df.select(fingerprint, "path").collect())

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files`."""
        return self._scan(list(paths))

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and read back the written rows."""
        return self._commit(df, "full", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` to a table without keys and read back the written rows."""
        if self.keys:
            raise ValueError(f"{self.path} has keys and takes upserts")
        return self._commit(df, "part", tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert one row per key, writing only those rows, and read them back."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if not self.exists():
            return self.replace(df, tag)
        if self.layout and not self._changes():
            self.replace(self.read())
        if to_compact := [
            paths for paths in self._layers().values() if len(paths) > MAX_UPSERTS
        ]:
            self._commit(self._merged(to_compact), "fold", None)
        return self._commit(df, "part", tag)

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories, which are safe to delete when no job runs."""
        names = folders.list_names(self.spark, self.path)
        managed = (
            name
            for name in names
            if name.startswith(_PENDING_PREFIX) or _COMMIT_PATTERN.match(name)
        )
        active = {
            path.removesuffix(f"/{partition}")
            for partition, paths in self._layers().items()
            for path in paths
        }
        latest = map(self._folder, self._changes()[-1:])
        return sorted(
            {f"{self.path}/{name}" for name in managed}.difference(active, latest)
        )

    def _changes(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_COMMIT_PATTERN.match, folders.list_names(self.spark, self.path)),
            )
        )

    def _folder(self, commit: re.Match) -> str:
        return f"{self.path}/{commit.string}"

    def _has_seed(self) -> bool:
        return bool(self.seed) and folders.exists(self.spark, self.seed)

    def _live_changes(self) -> list[re.Match]:
        commits = self._changes()
        full_indices = (
            index for index, commit in enumerate(commits) if commit["kind"] == "full"
        )
        return commits[max(full_indices, default=0) :]

    def _partitions(self, commit: re.Match) -> dict[str, str]:
        """Map a commit's partition names to paths. An unpartitioned table has one, named ""."""
        commit_dir = self._folder(commit)
        if not self.layout:
            return {"": commit_dir}
        names = filter(
            _PARTITION_PATTERN.match, folders.list_names(self.spark, commit_dir)
        )
        return {name: f"{commit_dir}/{name}" for name in names}

    def _layers(self) -> dict[str, list[str]]:
        """Return the base and delta paths of each partition, oldest first."""
        layers = {"": [self.seed]} if self._has_seed() else {}
        for commit in self._live_changes():
            if commit["kind"] == "full":
                layers = {}
            for partition, path in self._partitions(commit).items():
                previous_paths = (
                    layers.get(partition, []) if commit["kind"] == "part" else []
                )
                layers[partition] = [*previous_paths, path]
        return layers

    def _buckets(self, anew: bool = False) -> int:
        for commit in [] if anew else self._live_changes():
            for partition in self._partitions(commit):
                return int(_PARTITION_PATTERN.match(partition)["buckets"])
        return min(get_shuffle_partitions(self.spark), MAX_BUCKETS)

    def _read_some(self, predicate: Callable[[re.Match], bool]) -> DataFrame:
        layers = self._layers()
        return self._merged(
            [
                layers[p]
                for p in layers
                if not p or predicate(_PARTITION_PATTERN.match(p))
            ]
        )

    def _merged(self, layers: Collection[list[str]]) -> DataFrame:
        """Merge base and delta files on read. Only partitions with upserts need a join."""
        to_merge = [paths for paths in layers if self.keys and len(paths) > 1]
        passthrough_df = self._scan(
            [p for paths in layers if not to_merge or len(paths) == 1 for p in paths]
        )
        if not to_merge:
            return passthrough_df
        base_df = self._scan([paths[0] for paths in to_merge])
        upserts_df = self._scan([path for paths in to_merge for path in paths[1:]])
        unchanged_df = base_df.join(upserts_df, list(self.keys), "left_anti")
        if any(len(paths) > 2 for paths in to_merge):
            relative_path = substring_index(
                "_metadata.file_path", "/", -3 if self.layout else -2
            )
            versioned_df = upserts_df.withColumn(
                "_number", substring_index(relative_path, ".", 1).cast("int")
            )
            value_cols = [name for name in base_df.columns if name not in self.keys]
            upserts_df = latest_per_key(
                versioned_df, self.keys, ["_number", *value_cols]
            ).drop("_number")
        return passthrough_df.unionByName(unchanged_df).unionByName(upserts_df)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", bool(self.layout))
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths)

    def _commit(self, df: DataFrame, kind: str, tag: str | None) -> DataFrame:
        commits = self._changes()
        if any(commit["tag"] == tag for commit in commits):
            return df.limit(0)
        attempt_id = uuid.uuid4().hex
        pending_dir = f"{self.path}/{_PENDING_PREFIX}{attempt_id}"
        commit_dir = f"{self.path}/{_last_commit_number(commits) + 1:010d}.{kind}.{tag or attempt_id}"
        if self.layout:
            self._write_partitions(df, pending_dir, self._buckets(anew=kind == "full"))
        else:
            df.write.parquet(pending_dir)
        folders.rename(self.spark, pending_dir, commit_dir)
        if self.schema:
            return self._scan([commit_dir])
        return self.spark.read.schema(df.schema).parquet(commit_dir)

    def _write_partitions(self, df: DataFrame, path: str, num_buckets: int) -> None:
        """Write with a multiple of ``num_buckets`` tasks, so each task writes to one bucket."""
        num_tasks = num_buckets * max(
            get_shuffle_partitions(self.spark) // num_buckets, 1
        )
        repartitioned_df = df.repartition(num_tasks, self.layout.hashed_by)
        with_partition_df = repartitioned_df.select(
            "*", self.layout.partition(num_buckets)
        )
        sorted_df = with_partition_df.sortWithinPartitions("partition", *self.keys)
        sorted_df.write.partitionBy("partition").parquet(path)


def _last_commit_number(changes: list[re.Match]) -> int:
    return int(changes[-1]["number"]) if changes else 0
