"""Resolve table names to storage locations for one deployment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundgauge.session import new_scratch_path
from fundgauge.sources import folders
from fundgauge.sources.schemas import TABLE_KEYS, LANDED_TABLES, LAYOUTS, SCHEMAS
from fundgauge.sources.tables import APPENDED_PATTERN, Table

# Streams process a backlog in micro-batches of this size, so a failure loses only one batch's work.
BYTES_PER_BATCH = 2**40


@dataclass(frozen=True)
class Warehouse:
    """Input tables at ``data_dir/NAME.parquet`` and job outputs at ``output_dir/NAME``.

    Input tables, whether files or directories, are never modified. Each one seeds the table of the
    same name in ``output_dir``. In production both directories are the same, so that reports see
    what the jobs have loaded and published.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str

    def __post_init__(self) -> None:
        if not folders.exists(self.spark, self.data_dir):
            raise FileNotFoundError(f"no data folder at {self.data_dir}")

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Return a warehouse that uses ``data_dir`` for both input and output."""
        return cls(spark, data_dir, data_dir)

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> Warehouse:
        """Return a warehouse writing to ``output_dir``, or to a scratch path (dry run) if unset."""
        return cls(spark, data_dir, output_dir or new_scratch_path(spark))

    def table(self, name: str) -> Table:
        """Return a writable handle to the named table."""
        return Table(
            self.spark,
            f"{self.output_dir}/{name}",
            SCHEMAS.get(name),
            TABLE_KEYS.get(name, ()),
            seed=f"{self.data_dir}/{name}.parquet",
            layout=LAYOUTS.get(name),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's snapshot. Managed tables start empty; a missing landing table raises."""
        table = self.table(name)
        if name in LANDED_TABLES and not table.exists():
            raise FileNotFoundError(f"nothing has landed at {table.seed}")
        return table.read()

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table in ``data_dir`` as a stream of its landed and appended files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(
            f"{self.data_dir}/{{{name}.parquet,{name}/{APPENDED_PATTERN}}}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a table from the warehouse in ``data_dir``."""
    return Warehouse.at(spark, data_dir).read(name)
