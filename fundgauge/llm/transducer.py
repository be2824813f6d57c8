"""A word-to-token-id lexicon, stored as a minimal acyclic transducer in a memory-mapped file.

Ids are emitted on the earliest arc at which the word's prefix determines them. Later arcs carry no
output, so words share suffixes as well as prefixes (Mihov and Maurel, "Direct Construction of
Minimal Acyclic Subsequential Transducers", 2000).
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundgauge.llm.chunks import concat_segments, pack_ids

# Arcs are labelled with a byte or the end-of-word marker, and are keyed by state and label.
_END_LABEL = 256
_NUM_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.binary()}
)


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile a lexicon to an Arrow IPC file of arcs sorted by key, with the start state last."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        arcs = []
        for head, group in itertools.groupby(
            words, lambda word: word[depth : depth + 1]
        ):
            group = list(group)
            prefix_ids = os.path.commonprefix([entries[word] for word in group])
            target = build_state(group, depth + 1, len(prefix_ids)) if head else 0
            arcs.append(
                (
                    head[0] if head else _END_LABEL,
                    target,
                    pack_ids(prefix_ids[num_emitted:]),
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted(entries), 0, 0)
    columns = [
        [
            state * _NUM_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ],
        [target for arcs in states for _, target, _ in arcs],
        [output for arcs in states for _, _, output in arcs],
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.record_batch(columns, _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str) -> None:
        self.arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each binary word, or null if it is not in the lexicon.

        The traversal is vectorized: all words advance one byte per iteration.
        """
        keys = self.arcs["key"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        if not len(keys) or not len(words):
            return pa.nulls(len(words), pa.binary())
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        buffer = concat_segments(words, np.array([0, len(words)]))[0].as_buffer()
        labels = np.insert(
            np.frombuffer(buffer, np.uint8).astype(np.int16), word_ends, _END_LABEL
        )
        offsets = np.append(0, np.flatnonzero(labels == _END_LABEL) + 1)

        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = keys[-1] // _NUM_LABELS
        while len(positions):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
            is_match = keys[arcs] == lookup_keys
            matched_arcs[positions[is_match]] = arcs[is_match]
            is_active = is_match & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = targets[arcs[is_active]].astype(np.int64)

        outputs = self.arcs["output"].take(
            pa.array(matched_arcs, mask=matched_arcs < 0)
        )
        return pc.if_else(
            matched_arcs[offsets[1:] - 1] >= 0, concat_segments(outputs, offsets), None
        )
