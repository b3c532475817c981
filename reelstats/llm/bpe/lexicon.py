"""A minimal acyclic finite-state transducer (FST) that maps frequent words to token ids.

Each arc consumes one byte and emits the ids shared by all words reachable through it. Emitting ids
as early as possible makes common suffixes lead to equivalent states, which are deduplicated (Mihov
and Maurel 2001). The FST is stored as a few flat arrays in an Arrow file. Tasks memory-map the file,
so it needs no deserialisation and all workers on a machine share one copy.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.support.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

# This byte never occurs in UTF-8, so it is a safe terminator. Its arcs all lead to the final state.
_WORD_TERMINATOR = b"\xff"
_FINAL_STATE = 0
# Each state's arc labels form a 256-bit bitmap, stored as four 64-bit blocks.
_QUARTERS = 4


def compile_transducer(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build a transducer for the given UTF-8 words and return the serialised lexicon."""
    words = sorted(word + _WORD_TERMINATOR for word in ids_by_word)
    outputs = [tuple(ids_by_word[word[:-1]]) for word in words]
    # States are keyed by their arcs, each a tuple of (label, output ids, target state).
    states = {(): _FINAL_STATE}

    def build_state(start: int, stop: int, depth: int, emitted_count: int) -> int:
        arcs = []
        while start < stop and depth < len(words[start]):
            label = words[start][depth]
            end = bisect_right(words, label, start + 1, stop, key=itemgetter(depth))
            prefix = (
                outputs[start] if end == start + 1 else commonprefix(outputs[start:end])
            )
            arcs.append(
                (
                    label,
                    prefix[emitted_count:],
                    build_state(start, end, depth + 1, len(prefix)),
                )
            )
            start = end
        return states.setdefault(tuple(arcs), len(states))

    build_state(0, len(words), 0, 0)
    return _serialise_states(list(states))


class Lexicon:
    """A memory-mapped lexicon file."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._labels, self._first_arcs, self._targets = (
            batch[name].values.to_numpy()
            for name in ("labels", "first_arcs", "targets")
        )
        self._outputs = batch["outputs"].values
        self.state_count = len(self._labels) // _QUARTERS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up all words in one vectorised traversal. Return a mask of hits and their ids."""
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(words, _WORD_TERMINATOR, b"")
        )
        arc_by_position = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        state = np.full(len(words), self.state_count - 1)
        while len(positions):
            label = data[positions]
            block = _QUARTERS * state + (label >> 6)
            bit = np.uint64(1) << (label & 63)
            bitmap = self._labels[block]
            arc = self._first_arcs[block] + np.bitwise_count(bitmap & bit - 1)
            has_arc = bitmap & bit > 0
            arc_by_position[positions[has_arc]] = arc[has_arc]
            is_active = has_arc & (label != ord(_WORD_TERMINATOR))
            positions = positions[is_active] + 1
            state = self._targets[arc[is_active]]

        is_known = arc_by_position[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)[is_known]
        outputs = self._outputs.take(
            arc_by_position[concat_ranges(offsets[:-1][is_known], lengths)]
        )
        output_offsets = outputs.offsets.take(lengths_to_offsets(lengths)).cast(
            pa.int64()
        )
        return is_known, pa.LargeListArray.from_arrays(output_offsets, outputs.values)


def _serialise_states(states: list[tuple]) -> bytes:
    """Serialise the arcs to Arrow IPC in (state, label) order. The initial state comes last."""
    keys = [256 * state + arc[0] for state, arcs in enumerate(states) for arc in arcs]
    keys = np.array(keys, np.uint64)
    labels = np.zeros(_QUARTERS * len(states), np.uint64)
    np.bitwise_or.at(labels, keys >> 6, np.uint64(1) << (keys & 63))
    arrays = {
        "labels": pa.array(labels),
        "first_arcs": pa.array(
            lengths_to_offsets(np.bitwise_count(labels))[:-1], pa.int32()
        ),
        "outputs": pa.array(
            [arc[1] for arcs in states for arc in arcs], pa.list_(pa.int32())
        ),
        "targets": pa.array([arc[2] for arcs in states for arc in arcs], pa.int32()),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()
