"""Run this package's batch functions in Spark's Python workers with bounded memory usage."""

from __future__ import annotations

import functools
import hashlib
import io
import itertools
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import fundgauge
from fundgauge.session import new_scratch_path
from fundgauge.sources import folders

# Intermediate arrays can be up to 50x the size of the text, so batches are sliced to this size.
SLICE_BYTES = 2**21

_distributed_files: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def make_batch_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over non-null string or binary values.

    ``func_factory`` runs once per task and returns the function to apply to each slice of values.
    """
    distribute_file(spark, _zip_package(), ".zip")

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for values in batches:
            yield from (func(values[row_slice]) for row_slice in bounded_slices(values))

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing batches by the byte size of ``sized_by``."""
    distribute_file(df.sparkSession, _zip_package(), ".zip")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch[sized_by])
        )

    return df.mapInArrow(apply, schema)


def bounded_slices(values: pa.Array) -> list[slice]:
    """Return contiguous slices that each exceed ``SLICE_BYTES`` by at most one value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
    )
    return [
        slice(*bounds) for bounds in itertools.pairwise([*starts.tolist(), len(values)])
    ]


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name.

    The file is named by its content hash and sent only once. A ``.zip`` file becomes importable.
    """
    sc = spark.sparkContext
    name = hashlib.sha256(content).hexdigest() + suffix
    distributed = _distributed_files.setdefault(sc, set())
    if name not in distributed:
        path = f"{new_scratch_path(spark)}/{name}"
        folders.write_bytes(spark, path, content)
        (sc.addPyFile if suffix == ".zip" else sc.addFile)(
            folders.full_uri(spark, path)
        )
        distributed.add(name)
    return name


@functools.cache
def _zip_package() -> bytes:
    """Zip the package's modules for executors that do not have it installed."""
    package_dir = Path(fundgauge.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
