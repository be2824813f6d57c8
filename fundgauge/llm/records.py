"""Export token sequences as length-delimited binary records, with an index for shuffled reads.

A ``.records`` file is a sequence of frames, one per document. All numbers are little-endian::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload: uint8 bytes per token id | bool has a doc_id | int64 doc_id | token ids

Checksums use zlib's CRC-32, masked with a rotation and an offset because a plain CRC is weak on
data with embedded CRCs. The sidecar ``.index`` file stores two uint64 values for each record and
for the end of the file: the byte offset and the number of preceding tokens in the file.

Each task attempt writes its own files. The ``manifest`` Parquet table lists only the files from
committed attempts, so readers never see partial output from a lost executor.
"""

from __future__ import annotations

import functools
import itertools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from tokenizers import Tokenizer

from fundgauge.llm.chunks import ID_TYPE, encode_in_chunks, pack_ids
from fundgauge.llm.documents import text_or_empty
from fundgauge.llm.workers import SLICE_BYTES, distribute_file, map_batches
from fundgauge.operators.skew import repartition_for_explode
from fundgauge.sources import folders

# Roll over to a new file once the current one reaches this size.
FILE_BYTES = 2**26

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<B?q")
_INDEX_ENTRY = struct.Struct("<QQ")

# Standard CRC masking parameters: the right rotation in bits and the constant to add.
_MASK_ROTATION = 15
_MASK_OFFSET = 0xA282EAD8

_MANIFEST_SCHEMA = "task long, number long, name string, n_records long, n_tokens long"
_SEQUENCE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)

# Limits for the per-worker token id cache: number of chunks and bytes per chunk.
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32

# If chunking changes how this text is tokenized, fall back to encoding whole texts.
_PROBE_TEXT = (
    "One of the U.S. cases,  e.g. it's 1,024.5 in a row...\n\n  Über-all, end. "
)


class Record(NamedTuple):
    """A tokenized document in a record file."""

    doc_id: int | None
    ids: np.ndarray


def write_records(
    docs: DataFrame,
    export_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the records sorted by ``doc_id``.

    ``export_dir`` must be accessible to all executors and must not already contain an export. A
    null or empty text produces only ``end_id``. Null ids sort first, ties are broken by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input writes no record files.
    """
    spark = docs.sparkSession
    uri = folders.full_uri(spark, export_dir)
    tokenizer_file = distribute_file(spark, Path(tokenizer_path).read_bytes(), ".json")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(tokenizer_file)
        records = (
            Record(doc_id, np.frombuffer(ids + pack_ids([end_id]), ID_TYPE))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        partition_id = TaskContext.get().partitionId()
        for number, first_record in enumerate(records):
            name = f"tokens-{partition_id:06d}-{number:04d}-{uuid.uuid4().hex}"
            counts = _write_file(
                uri, name, itertools.chain([first_record], records), file_bytes
            )
            yield pa.RecordBatch.from_pylist(
                [dict(task=partition_id, number=number, name=name, **counts)]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(ordered, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{export_dir}/manifest"
    )


def read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a row per file with ``start``, its token offset in ``task`` and ``number`` order."""
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{export_dir}/manifest")
    return files.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_records(
    spark: SparkSession, export_dir: str, seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, packed 32-bit ``ids`` and ``n_tokens``.

    ``start`` is the global token offset. Passing a ``seed`` shuffles the order of the files and of
    the records within each file. A length or checksum mismatch fails the job.
    """
    uri = folders.full_uri(spark, export_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(uri, file["name"], file["start"], seed)

    sort_key = col("start") if seed is None else xxhash64("start", lit(seed))
    files = read_manifest(spark, export_dir).select(
        "name", "start", sort_key.alias("order")
    )
    partitioned = repartition_for_explode(files, ["order"]).sortWithinPartitions(
        "order"
    )
    records = map_batches(
        partitioned,
        read_partition,
        "doc_id long, start long, ids binary",
        sized_by="name",
    )
    return records.withColumn("n_tokens", expr(f"length(ids) div {ID_TYPE.itemsize}"))


class RecordFile:
    """Random-access reader for a record file, for use in training loops.

    Each lookup issues one read, unless ``preload`` is set to load the whole file into memory.
    """

    def __init__(self, folder_uri: str, name: str, preload: bool = False) -> None:
        fs, folder = FileSystem.from_uri(folder_uri)
        with fs.open_input_file(f"{folder}/{name}.index") as index_file:
            self.offsets, self.starts = zip(
                *_INDEX_ENTRY.iter_unpack(index_file.read())
            )
        self._path = f"{folder}/{name}.records"
        self._source = fs.open_input_file(self._path)
        if preload:
            with self._source as data_file:
                self._source = pa.BufferReader(data_file.read())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> Record:
        number = range(len(self))[number]
        begin, end = self.offsets[number : number + 2]
        frame = self._source.read_at(end - begin, begin)
        payload = frame[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
        if frame != _frame_record(payload):
            raise OSError(f"record {number} of {self._path} is damaged")
        width, has_id, doc_id = _HEADER.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
        return Record(doc_id if has_id else None, ids.astype(ID_TYPE))


def _write_file(
    uri: str, name: str, records: Iterable[Record], file_bytes: int
) -> dict[str, int]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    n_bytes = n_records = n_tokens = 0
    with (
        fs.open_output_stream(
            f"{folder}/{name}.records", buffer_size=2**20
        ) as data_file,
        fs.open_output_stream(
            f"{folder}/{name}.index", buffer_size=2**16
        ) as index_file,
    ):
        index_file.write(_INDEX_ENTRY.pack(0, 0))
        for doc_id, ids in records:
            width = 2 if ids.max() < 2**16 else 4
            header = _HEADER.pack(width, doc_id is not None, doc_id or 0)
            n_bytes += data_file.write(
                _frame_record(header + ids.astype(f"<u{width}").tobytes())
            )
            n_records, n_tokens = n_records + 1, n_tokens + len(ids)
            index_file.write(_INDEX_ENTRY.pack(n_bytes, n_tokens))
            if n_bytes >= file_bytes:
                break
    return {"n_records": n_records, "n_tokens": n_tokens}


def _read_file(
    uri: str, name: str, start: int, seed: int | None
) -> Iterator[pa.RecordBatch]:
    file = RecordFile(uri, name, preload=True)
    read_order = np.arange(len(file))
    if seed is not None:
        np.random.default_rng([seed, start]).shuffle(read_order)
    for indices in np.array_split(
        read_order, min(len(file), file.offsets[-1] // SLICE_BYTES + 1)
    ):
        doc_ids, sequences = zip(*(file[index] for index in indices))
        starts = [start + file.starts[index] for index in indices]
        yield pa.record_batch(
            [doc_ids, starts, [ids.tobytes() for ids in sequences]], _SEQUENCE_SCHEMA
        )


def _frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = crc >> _MASK_ROTATION | crc << (32 - _MASK_ROTATION)
    return _CHECKSUM.pack((rotated + _MASK_OFFSET) % 2**32)


class _CachingEncoder:
    """Wrapper around ``tokenizers`` that caches the token ids of repeated chunks."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        chunked_ids = encode_in_chunks(pa.array([_PROBE_TEXT]), self._encode_chunks)
        self._can_cut = chunked_ids[0].as_py() == self._encode(_PROBE_TEXT.encode())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self._can_cut:
            return encode_in_chunks(texts, self._encode_chunks).to_pylist()
        return list(map(self._encode, texts.cast(pa.binary()).to_pylist()))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        get_cached = self._known.get
        chunks = chunks.to_numpy(zero_copy_only=False)
        return pa.array(
            [get_cached(chunk) or self._encode(chunk) for chunk in chunks], pa.binary()
        )

    def _encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        ids = pack_ids(encoding.ids)
        if (
            len(text) <= _MAX_CACHED_CHUNK_BYTES
            and len(self._known) < _MAX_CACHED_CHUNKS
        ):
            self._known[text] = ids
        return ids


@functools.lru_cache(1)
def _load_encoder(name: str) -> _CachingEncoder:
    return _CachingEncoder(SparkFiles.get(name))
