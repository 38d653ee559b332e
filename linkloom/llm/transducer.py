"""A minimal acyclic finite-state transducer (FST) from words to id lists, stored in a memory-mappable file.

Each id is emitted on the earliest arc where it is common to all words using that arc. States with identical
arcs are then merged, so words share suffixes as well as prefixes (Mihov and Maurel, 2001).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, row_sums

Ids = tuple[int, ...]
_Arc = tuple[int, Ids, int]

# End-of-word marker; this byte never occurs in UTF-8.
_END = 0xFF
# Number of 64-bit blocks in each state's label bitset.
_NUM_QUARTERS = 4


def _build_minimal_states(
    entries: Iterable[tuple[bytes, Ids]],
) -> list[tuple[_Arc, ...]]:
    """Return the ``(label, output, target)`` arcs of every state, with the start state last."""
    state_ids: dict[tuple[_Arc, ...], int] = {(): 0}
    # States along the previous word. Until a state is frozen, its arcs hold the full output from the start state.
    path: list[list[_Arc]] = [[]]
    prev_word = b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            common_output = (
                commonprefix([output for _, output, _ in arcs])
                if len(arcs) > 1
                else arcs[0][1]
            )
            state = tuple(
                (label, output[len(common_output) :], target)
                for label, output, target in arcs
            )
            path[-1].append(
                (
                    prev_word[len(path) - 1],
                    common_output,
                    state_ids.setdefault(state, len(state_ids)),
                )
            )

    for word, ids in sorted(entries):
        freeze_suffix(len(commonprefix([prev_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END, ids, 0))
        prev_word = word
    freeze_suffix(0)
    return [*state_ids, tuple(path[0])]


@dataclass(frozen=True)
class Transducer:
    """An array-backed FST. Arcs are sorted by state and label, so a popcount of a state's lower labels locates an arc."""

    labels: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Ids]]) -> Transducer:
        """Build a transducer from distinct UTF-8 words and their ids."""
        states = _build_minimal_states(entries)
        arcs = [
            (state, *arc)
            for state, state_arcs in enumerate(states)
            for arc in sorted(state_arcs)
        ]
        sources, labels, outputs, targets = zip(*arcs) if arcs else ((),) * 4
        bit_indices = 256 * np.array(sources, np.uint64) + np.array(labels, np.uint64)
        label_bitsets = np.zeros(_NUM_QUARTERS * len(states), np.uint64)
        np.bitwise_or.at(label_bitsets, bit_indices >> 6, 1 << (bit_indices & 63))
        return cls(
            label_bitsets,
            lengths_to_offsets(np.bitwise_count(label_bitsets)).astype(np.int32),
            np.array(targets, np.int32),
            np.array([token for output in outputs for token in output], np.int32),
            lengths_to_offsets([len(output) for output in outputs]).astype(np.int32),
        )

    def to_bytes(self) -> bytes:
        """Serialize for :meth:`memory_map` as an Arrow IPC file with a single row of list columns."""
        batch = pa.record_batch(
            {
                field.name: pa.array([getattr(self, field.name)])
                for field in fields(self)
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a local file. All processes on a machine share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(*(column.values.to_numpy() for column in batch.columns))

    @property
    def n_states(self) -> int:
        """The number of states, including the start state and the single final state."""
        return len(self.labels) // _NUM_QUARTERS

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Run a vectorized lookup and return a mask of known words and each word's ids (empty if unknown)."""
        data = np.insert(words.values, words.offsets[1:], _END)
        offsets = words.offsets + np.arange(len(words) + 1)
        visited_arcs = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        while len(positions):
            label = data[positions]
            block = _NUM_QUARTERS * state + (label >> 6)
            bit = np.uint64(1) << (label & 63)
            bitset = self.labels[block]
            arc = np.where(
                bitset & bit,
                self.first_arcs[block] + np.bitwise_count(bitset & (bit - 1)),
                -1,
            )
            visited_arcs[positions] = arc
            active = np.flatnonzero((arc >= 0) & (label != _END))
            positions = positions[active] + 1
            state = self.targets[arc[active]]
        is_known = visited_arcs[offsets[1:] - 1] >= 0
        has_output = np.repeat(is_known, np.diff(offsets)) & (
            self.output_offsets[visited_arcs + 1] > self.output_offsets[visited_arcs]
        )
        arc_outputs = RaggedArray(self.outputs, self.output_offsets).take(
            visited_arcs[has_output]
        )
        return is_known, arc_outputs.joined(
            lengths_to_offsets(row_sums(has_output, offsets))
        )
