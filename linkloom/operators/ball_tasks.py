"""Executor-side logic for expanding the reachability balls of one block of a packed graph.

A vertex's ball is the set of vertices that can reach it. A sparse ball lists its members, each encoded as 26 hash bits
followed by a 6-bit geometric level. A dense ball stores the maximum level in each of its HyperLogLog registers. Only
deltas (new members and increased registers) are propagated.

Members are hash-partitioned into lanes, and a ball's cardinality is the sum over all lanes. Each lane has its own
copy of the blocks, numbered after those of the previous lane. Spark serializes this module with the task.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.operators.rank_tasks import (
    Message,
    get_block_array,
    to_record_batch,
    distinct,
    pack,
    owned_vertex_mask,
    concat_ranges,
    iter_block_slices,
    unpack,
)

# The sender id marking a block's previous state, and the message types. Growth messages store their step as the sender.
_SELF_MESSAGE = -1
_MEMBERS, _REGISTERS, _GROWTH = range(3)
_SLICE_BYTES = 4 << 20


def _pack_registers(ids: np.ndarray, registers: np.ndarray) -> bytes:
    """Encode levels as nibbles, ranked by frequency. Large balls share a register's maximum, so it has its own code."""
    max_levels = registers.max(axis=0)
    levels = (registers + 1) * ((registers != max_levels) | (registers == 0))
    codebook = np.argsort(
        -np.bincount(levels[::16].ravel(), minlength=256), kind="stable"
    ).astype(np.uint8)
    codes = np.frombuffer(
        levels.tobytes().translate(np.argsort(codebook).astype(np.uint8)), np.uint8
    )
    even, odd = codes[::2].copy(), codes[1::2].copy()
    data = np.concatenate(
        [codebook, max_levels, even << 4 | odd & 15, even & 240 | odd >> 4]
    )
    return (
        len(packed_ids := pack(ids)).to_bytes(4)
        + packed_ids
        + pa.Codec("zstd", 3).compress(data, asbytes=True)
    )


def _unpack_registers(packed: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids_end = 4 + int.from_bytes(packed[:4])
    (ids,) = unpack(packed[4:ids_end])
    data = np.frombuffer(
        pa.decompress(packed[ids_end:], 256 + (1 + len(ids)) * width, "zstd"), np.uint8
    )
    codebook, max_levels, nibbles = np.split(data, [256, 256 + width])
    low, high = nibbles.reshape(2, -1)
    codes = np.stack([high & 240 | low >> 4, high << 4 | low & 15], axis=1)
    levels = np.frombuffer(codes.tobytes().translate(codebook), np.uint8).reshape(
        -1, width
    )
    return ids, levels + (levels == 0) * (max_levels + 1) - 1


class Balls:
    """Balls for the sorted ``ids``. ``members`` is sorted, with the ball index in the upper 32 bits of each entry."""

    def __init__(self, ids: np.ndarray, width: int) -> None:
        self.ids = ids
        self.width = width
        self.longest_list = 8 + width // 8
        self.members = np.zeros(0, np.int64)
        self.is_large = np.zeros(len(ids), bool)
        self.registers = np.zeros((len(ids), width), np.uint8)

    def slices(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """Split the indices in ``places`` into chunks whose registers are cheap to copy."""
        chunk_size = max(1, _SLICE_BYTES // self.width)
        return (
            places[start : start + chunk_size]
            for start in range(0, len(places), chunk_size)
        )

    def add_members(self, *members: np.ndarray) -> None:
        """Add members to the sparse lists, moving those of oversized lists and dense balls into the registers."""
        merged = distinct(self.members, *members)
        self.is_large |= (
            np.bincount(merged >> 32, minlength=len(self.ids)) > self.longest_list
        )
        is_dense = self.is_large[merged >> 32]
        dense_members, self.members = merged[is_dense], merged[~is_dense]
        register_idx = (dense_members >> 32) * self.width + (
            (dense_members >> 6) & (self.width - 1)
        )
        np.maximum.at(
            self.registers.ravel(), register_idx, (dense_members & 63).astype(np.uint8)
        )

    def add_registers(self, places: np.ndarray, registers: np.ndarray) -> None:
        """Merge one row of registers into the ball at each index in ``places``. Indices must be unique."""
        self.registers[places] = np.maximum(self.registers[places], registers)
        self.is_large[places] = True

    def add_parcels(self, parcels: pa.Table) -> None:
        """Deserialize the balls in ``parcels`` and merge them by vertex id."""
        buffered, num_buffered = [], 0
        for message_type, packed in zip(parcels["score"].to_pylist(), parcels["data"]):
            data = packed.as_py()
            if message_type == _MEMBERS:
                vertex_ids, members = unpack(data, np.int64)
                buffered.append(np.searchsorted(self.ids, vertex_ids) << 32 | members)
                if (num_buffered := num_buffered + len(vertex_ids)) > max(
                    _SLICE_BYTES // 8, len(self.members)
                ):
                    self.add_members(*buffered)
                    buffered, num_buffered = [], 0
            elif message_type == _REGISTERS:
                vertex_ids, registers = _unpack_registers(data, self.width)
                self.add_registers(np.searchsorted(self.ids, vertex_ids), registers)
        self.add_members(*buffered)

    def parcels(self, cuts: np.ndarray, first: int, sender: int) -> Iterator[Message]:
        """Serialize the balls into messages for the blocks that own their ids. Block numbers start at ``first``."""
        vertex_ids = self.ids[self.members >> 32]
        for block, span in iter_block_slices(cuts, vertex_ids):
            yield first + block, sender, _MEMBERS, pack(
                vertex_ids[span], self.members[span] & 0xFFFFFFFF
            )
        for indices in self.slices(np.flatnonzero(self.is_large)):
            for block, span in iter_block_slices(cuts, self.ids[indices]):
                data = _pack_registers(
                    self.ids[indices[span]], self.registers[indices[span]]
                )
                yield first + block, sender, _REGISTERS, data

    def estimates(self, places: np.ndarray) -> np.ndarray:
        """Estimate the cardinality of dense balls with Ertl's estimator, which needs no bias correction table."""
        registers = self.registers[places]
        inv_sum = (
            np.append(0, 0.5 ** np.arange(1, 64))
            .astype(np.float32)[registers]
            .sum(axis=1, dtype=np.float64)
        )
        sigma = power = (registers == 0).sum(axis=1, dtype=np.int32) / self.width
        for exponent in range(32):
            power = power * power
            sigma = sigma + power * 2.0**exponent
        scale = self.width**2 / (2 * np.log(2) * (1 + 1.079 / self.width))
        return (
            np.rint(scale / (inv_sum + self.width * sigma))
            .astype(np.int64)
            .clip(self.longest_list + 1)
        )


def deal_balls(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Route ``(lane, id, members, registers, changed)`` rows to their blocks, sending changed rows as deltas."""
    for batch in batches:
        for lane, changed in product(batch["lane"].unique().to_pylist(), (True, False)):
            mask = pc.and_(
                pc.equal(batch["lane"], lane), pc.equal(batch["changed"], changed)
            )
            rows = batch.filter(mask).sort_by("id")
            balls = Balls(rows["id"].to_numpy(), width)
            members = rows["members"]
            registers = np.frombuffer(
                b"".join(rows["registers"].to_pylist()), np.uint8
            ).reshape(-1, width)
            balls.add_registers(
                np.flatnonzero(pc.binary_length(rows["registers"])), registers
            )
            balls.add_members(
                pc.list_parent_indices(members).to_numpy() << 32
                | members.flatten().to_numpy()
            )
            yield to_record_batch(
                balls.parcels(
                    cuts, lane * (len(cuts) + 1), 0 if changed else _SELF_MESSAGE
                )
            )


def _merge_messages(
    parcels: pa.Table, ids: np.ndarray, width: int
) -> tuple[Balls, Balls, np.ndarray]:
    """Merge incoming messages and return the updated balls, their deltas and each ball's cardinality growth."""
    balls = Balls(ids, width)
    is_state = pc.equal(parcels["sender"], _SELF_MESSAGE)
    balls.add_parcels(parcels.filter(is_state))
    delta = copy.deepcopy(balls)
    balls.add_parcels(parcels.filter(pc.invert(is_state)))
    added = np.bincount(balls.members >> 32, minlength=len(ids)) - np.bincount(
        delta.members >> 32, minlength=len(ids)
    )
    delta.members = np.delete(
        balls.members,
        np.searchsorted(
            balls.members, _filter_small_ball_members(delta.members, balls)
        ),
    )
    for indices in balls.slices(np.flatnonzero(balls.is_large)):
        registers = balls.registers[indices]
        increased = registers > delta.registers[indices]
        changed_idx = indices[increased.any(axis=1)]
        prev_dense_idx = changed_idx[delta.is_large[changed_idx]]
        added[changed_idx] += balls.estimates(changed_idx)
        added[prev_dense_idx] -= delta.estimates(prev_dense_idx)
        delta.registers[indices], delta.is_large[indices] = (
            registers * increased,
            increased.any(axis=1),
        )
    return balls, delta, added


def _filter_small_ball_members(members: np.ndarray, balls: Balls) -> np.ndarray:
    return members[~balls.is_large[members >> 32]]


def _merge_registers_into(
    outgoing: Balls, delta: Balls, sources: np.ndarray, places: np.ndarray
) -> None:
    """Merge the registers of ``sources`` into the balls at the sorted ``places``, with a tree reduction per ball."""
    registers = delta.registers[sources]
    group_pos = np.arange(len(places)) - np.searchsorted(places, places)
    stride = 1
    while len(right_idx := np.flatnonzero(group_pos % (2 * stride) == stride)):
        registers[right_idx - stride] = np.maximum(
            registers[right_idx - stride], registers[right_idx]
        )
        stride *= 2
    outgoing.add_registers(places[group_pos == 0], registers[group_pos == 0])


def _build_outgoing_messages(
    delta: Balls, block: pa.Table, cuts: np.ndarray
) -> Iterator[Message]:
    """Yield messages with the deltas of a block's vertices, aggregated by destination vertex."""
    counts = np.bincount(delta.members >> 32, minlength=len(delta.ids))
    starts = np.cumsum(counts) - counts
    target_idx = get_block_array(block, "places", np.int32)
    sources = np.repeat(np.arange(len(delta.ids)), get_block_array(block, "fanouts"))
    first_block = block["block"][0].as_py() // (len(cuts) + 1) * (len(cuts) + 1)
    active_edges = np.flatnonzero((delta.is_large | (counts > 0))[sources])
    for edge_idx in delta.slices(active_edges[np.argsort(target_idx[active_edges])]):
        src, (targets, dst) = sources[edge_idx], np.unique(
            target_idx[edge_idx], return_inverse=True
        )
        outgoing = Balls(get_block_array(block, "targets")[targets], delta.width)
        is_dense = delta.is_large[src]
        _merge_registers_into(outgoing, delta, src[is_dense], dst[is_dense])
        members = delta.members[concat_ranges(starts[src], counts[src])] & 0xFFFFFFFF
        outgoing.add_members(np.repeat(dst, counts[src]) << 32 | members)
        yield from outgoing.parcels(cuts, first_block, 0)


def widen_block(
    parcels: pa.Table, block: pa.Table, cuts: np.ndarray, width: int, step: int
) -> pa.Table:
    """Merge incoming messages and propagate the deltas. Step 0 loads the initial state and records no growth."""
    growth = parcels.filter(pc.equal(parcels["score"], _GROWTH))
    if np.count_nonzero(parcels["sender"].to_numpy() != _SELF_MESSAGE) == len(growth):
        return parcels
    block_id = block["block"][0].as_py()
    ids = get_block_array(block, "ids")
    balls, delta, added = _merge_messages(parcels, ids, width)
    state = [*balls.parcels(cuts[:0], block_id, _SELF_MESSAGE)]
    if step and added.any():
        state.append(
            (block_id, step, _GROWTH, pack(ids[added != 0], added[added != 0]))
        )
    outgoing = pa.Table.from_batches(
        [to_record_batch([*state, *_build_outgoing_messages(delta, block, cuts)])]
    )
    return pa.concat_tables([outgoing, growth.cast(outgoing.schema)])


def report_balls(
    parcels: pa.Table, block: pa.Table, cuts: np.ndarray, width: int, steps: int
) -> pa.Table:
    """Return rows in the input schema of :func:`deal_balls`, plus an ``added`` column with the growth per step."""
    lane = block["block"][0].as_py() // (len(cuts) + 1)
    ids = get_block_array(block, "ids")
    added = np.zeros((len(ids), steps), np.int64)
    balls, delta, added[:, -1] = _merge_messages(parcels, ids, width)
    for message in parcels.filter(pc.equal(parcels["score"], _GROWTH)).to_pylist():
        vertex_ids, increments = unpack(message["data"], np.int64)
        added[np.searchsorted(ids, vertex_ids), message["sender"] - 1] = increments
    changed = delta.is_large | (
        np.bincount(delta.members >> 32, minlength=len(ids)) > 0
    )
    offsets = np.searchsorted(balls.members >> 32, np.arange(len(ids) + 1))
    members = pa.ListArray.from_arrays(offsets, balls.members & 0xFFFFFFFF)

    def build_batch(places: np.ndarray) -> pa.RecordBatch:
        registers = [
            balls.registers[idx].tobytes() if balls.is_large[idx] else b""
            for idx in places
        ]
        growth = pa.ListArray.from_arrays(
            np.arange(len(places) + 1) * steps, added[places].ravel()
        )
        columns = [
            ids[places],
            members.take(places),
            pa.array(registers, pa.binary()),
            changed[places],
            growth,
        ]
        lanes = np.full(len(places), lane, np.int32)
        return pa.record_batch(
            [lanes, *columns],
            ["lane", "id", "members", "registers", "changed", "added"],
        )

    owned_idx = np.flatnonzero(owned_vertex_mask(block, cuts))
    return pa.Table.from_batches(
        [build_batch(chunk) for chunk in balls.slices(owned_idx)]
        or [build_batch(owned_idx)]
    )
