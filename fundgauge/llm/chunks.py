"""Split texts into independently tokenizable chunks, so each distinct chunk is encoded only once.

Token ids are packed as little-endian unsigned 32-bit integers in a single binary value. This lets
Arrow gather and concatenate them without allocating an object per token.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of chunks and each text's offset into it, plus the end offset.

    A chunk starts at a space before a visible character, and at a period or comma after an ASCII
    letter. The split is lossless: concatenating a text's chunks reproduces the text.
    """
    offsets, data = _get_buffers(texts)
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_VISIBLE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return _build_binary_array(starts, data), starts.searchsorted(offsets)


def encode_in_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the packed token ids of each text, calling ``encode`` on the distinct chunks only."""
    chunks, bounds = split_into_chunks(texts)
    distinct = chunks.dictionary_encode()
    return concat_segments(encode(distinct.dictionary).take(distinct.indices), bounds)


def concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` between each pair of consecutive ``bounds``."""
    offsets, data = _get_buffers(values)
    return _build_binary_array(offsets[bounds], data)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and each sequence's offset into it, plus the end offset."""
    offsets, data = _get_buffers(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("a sequence does not consist of whole ids")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][: len(values) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
