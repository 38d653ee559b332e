"""Executor-side functions that process one block of a packed graph.

Block ``b`` holds the ids from ``cuts[b - 1]`` to ``cuts[b]``, inclusive. A boundary vertex therefore belongs to several
blocks: its arcs are split among them, all receive its messages, and only the first outputs its result.
Blocks exchange messages (``parcels``) with the schema ``(block, sender, score, data)``.
The module imports nothing from the package, so Spark can serialize it with the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

Message = tuple[int, int, int, bytes]

# Sentinel sender ids for rows that carry accumulated gains or arcs rather than vertex messages.
_GAINS, _ARCS = -1, -2
_CHUNK_BYTES = 16 << 20


def pack(ids: np.ndarray, *columns: np.ndarray) -> bytes:
    """Delta-encode the sorted ids, then byte-shuffle and compress them together with the 64-bit columns."""
    words = np.stack([ids, *(column.view(np.int64) for column in columns)])
    words[0, 1:] -= ids[:-1]
    byte_planes = words.view(np.uint8).reshape(len(words), -1, 8).transpose(0, 2, 1)
    data = np.ascontiguousarray(byte_planes).ravel()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    """Decode the output of :func:`pack` into the ids and one column per dtype in ``kinds``."""
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    words = np.stack(
        [*byte_planes.reshape(1 + len(kinds), 8, -1).transpose(1, 0, 2)], axis=-1
    ).view(np.int64)[..., 0]
    return [
        np.cumsum(words[0]),
        *(column.view(kind) for column, kind in zip(words[1:], kinds)),
    ]


def to_record_batch(parcels: Iterable[Message]) -> pa.RecordBatch:
    """Build an Arrow record batch with one row per message."""
    schema = pa.schema(
        {
            "block": pa.int32(),
            "sender": pa.int32(),
            "score": pa.int32(),
            "data": pa.binary(),
        }
    )
    return pa.record_batch([*zip(*parcels)] or [()] * len(schema), schema)


def iter_block_slices(cuts: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(block, slice)`` for each block that holds any of the sorted ``ids``."""
    starts = [0, *np.searchsorted(ids, cuts)]
    stops = [*np.searchsorted(ids, cuts, "right"), len(ids)]
    for block, (start, stop) in enumerate(zip(starts, stops)):
        if start < stop:
            yield block, slice(start, stop)


def build_messages(
    cuts: np.ndarray, sender: int, score: int, ids: np.ndarray, *columns: np.ndarray
) -> Iterator[Message]:
    """Pack the sorted ``ids`` and their columns into one message per destination block."""
    for block, block_slice in iter_block_slices(cuts, ids):
        yield block, sender, score, pack(
            *(column[block_slice] for column in (ids, *columns))
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the columns of the batches as NumPy arrays, in chunks of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    ids = np.sort(np.concatenate(arrays))
    return np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])


def _unique_arc_indices(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return one index per distinct arc, ordered by ``src``, then ``dst``."""
    keys = (
        np.unique(src, return_inverse=True)[1] << 32
        | np.unique(dst, return_inverse=True)[1]
    )
    order = np.argsort(keys)
    return order[np.diff(keys[order], prepend=-1) > 0]


def deal_arcs(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, repeats: bool = True
) -> Iterator[pa.RecordBatch]:
    """Route each arc ``(src, dst, draw)`` to one of its source's blocks, and its endpoint ids to all their blocks."""
    for chunk in chunks(batches):
        order = np.argsort(chunk[0]) if repeats else _unique_arc_indices(*chunk[:2])
        src, dst, salt = (column[order] for column in chunk)
        first_block = np.searchsorted(cuts, src)
        last_block = np.searchsorted(cuts, src, "right")
        block_ids = first_block + salt % (last_block - first_block + 1)
        rows_by_block = np.split(
            np.argsort(block_ids, kind="stable"), np.cumsum(np.bincount(block_ids))
        )
        arcs = [
            (block, _ARCS, 0, pack(src[rows], dst[rows]))
            for block, rows in enumerate(rows_by_block)
            if len(rows)
        ]
        yield to_record_batch(
            [
                *arcs,
                *build_messages(
                    cuts, 0, 0, distinct(dst, src[first_block < last_block])
                ),
            ]
        )


def build_block(
    parcels: pa.Table, shared_degrees: dict[int, int], repeats: bool = True
) -> pa.Table:
    """Build one row with a block's ``ids``, local (``fanouts``) and global (``degrees``) out-degrees and arc targets."""
    ids, arcs = np.zeros(0, np.int64), [[np.zeros(0, np.int64)] * 2]
    for batch in batched(zip(parcels["sender"].to_pylist(), parcels["data"]), 64):
        arcs += [
            unpack(data.as_py(), np.int64) for sender, data in batch if sender == _ARCS
        ]
        ids = distinct(
            ids, *(unpack(data.as_py())[0] for sender, data in batch if sender != _ARCS)
        )
    src, dst = (np.concatenate(endpoints) for endpoints in zip(*arcs))
    arcs.clear()
    ids, order = distinct(ids, src), np.argsort(src)
    fanouts = np.diff(np.searchsorted(src[order], ids, "right"), prepend=0)
    targets, target_idx = np.unique(dst[order], return_inverse=True)
    if not repeats:
        arc_keys = distinct(np.repeat(np.arange(len(ids)), fanouts) << 32 | target_idx)
        fanouts = np.bincount(arc_keys >> 32, minlength=len(ids))
        target_idx = arc_keys & 0xFFFFFFFF
    degrees = fanouts.copy()
    shared_idx = np.flatnonzero(np.isin(ids, list(shared_degrees), kind="sort"))
    degrees[shared_idx] = [
        shared_degrees[vertex] for vertex in ids[shared_idx].tolist()
    ]
    arrays = {
        "ids": ids,
        "fanouts": fanouts,
        "degrees": degrees,
        "targets": targets,
        "places": target_idx.astype(np.int32),
    }
    return pa.table(
        {"block": parcels["block"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def get_block_array(
    block: pa.Table | pa.RecordBatch, name: str, kind: type = np.int64
) -> np.ndarray:
    """Return the named array from a block created by :func:`build_block`."""
    return np.frombuffer(block[name][0].as_buffer(), kind)


def owned_vertex_mask(block: pa.Table | pa.RecordBatch, cuts: np.ndarray) -> np.ndarray:
    """Return a mask of the block's ids that belong to no earlier block."""
    block_id = block["block"][0].as_py() % (len(cuts) + 1)
    ids = get_block_array(block, "ids")
    return ids > cuts[block_id - 1] if block_id else np.ones(len(ids), bool)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over the blocks as single-row record batches."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def list_vertices(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each vertex ``id`` in the blocks exactly once."""
    for block in iter_blocks(batches):
        yield pa.record_batch(
            {"id": get_block_array(block, "ids")[owned_vertex_mask(block, cuts)]}
        )


def deal_changes(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Route deltas with magnitude above ``tolerance`` to their blocks. Rows hold an id and one delta per score."""
    for ids, *scores in chunks(batches):
        order = np.argsort(ids)
        for score, deltas in enumerate(scores):
            active_idx = order[np.abs(deltas[order]) > tolerance]
            yield to_record_batch(
                build_messages(cuts, 0, score, ids[active_idx], deltas[active_idx])
            )


def _sum_incoming_messages(
    parcels: pa.Table, ids: np.ndarray, score: int
) -> np.ndarray:
    """Return each vertex's incoming contributions and prior gains, summed in the same order in every block."""
    sums = np.zeros((2, len(ids)))
    senders = parcels["sender"].to_numpy()
    for row in sorted(
        np.flatnonzero(parcels["score"].to_numpy() == score), key=senders.__getitem__
    ):
        target_ids, values = unpack(parcels["data"][row].as_py(), np.float64)
        np.add.at(
            sums[int(senders[row] == _GAINS)], np.searchsorted(ids, target_ids), values
        )
    return sums


def _scatter_contributions(
    block: pa.Table,
    cuts: np.ndarray,
    score: int,
    values: np.ndarray,
    is_active: np.ndarray,
) -> Iterator[Message]:
    """Split each active vertex's value evenly over its arcs and emit the totals by target."""
    fanouts = get_block_array(block, "fanouts")
    targets = get_block_array(block, "targets")
    if (is_active := is_active & (fanouts > 0)).any():
        shares = np.repeat(
            values[is_active] / get_block_array(block, "degrees")[is_active],
            fanouts[is_active],
        )
        totals = np.bincount(
            get_block_array(block, "places", np.int32)[np.repeat(is_active, fanouts)],
            shares,
            len(targets),
        )
        nonzero_idx = np.flatnonzero(totals != 0)
        yield from build_messages(
            cuts,
            block["block"][0].as_py(),
            score,
            targets[nonzero_idx],
            totals[nonzero_idx],
        )


def step_block(
    parcels: pa.Table,
    block: pa.Table,
    cuts: np.ndarray,
    tolerance: float,
    damping: float,
    is_first: bool,
) -> pa.Table:
    """Propagate incoming deltas with magnitude above ``tolerance``. First-step inputs do not count as gains."""
    outgoing: list[Message] = []
    for score in set(parcels["score"].to_pylist()) if len(block) else ():
        block_id = block["block"][0].as_py()
        ids = get_block_array(block, "ids")
        incoming, prior_gains = _sum_incoming_messages(parcels, ids, score)
        if not is_first and len(
            nonzero_idx := np.flatnonzero(prior_gains + incoming != 0)
        ):
            outgoing.append(
                (
                    block_id,
                    _GAINS,
                    score,
                    pack(ids[nonzero_idx], (prior_gains + incoming)[nonzero_idx]),
                )
            )
        outgoing += _scatter_contributions(
            block, cuts, score, damping * incoming, np.abs(incoming) > tolerance
        )
    return pa.Table.from_batches([to_record_batch(outgoing)])


def share_first_ranks(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Scatter an initial rank of 1 from every source vertex in the blocks."""
    for block in iter_blocks(batches):
        ranks = np.ones(len(get_block_array(block, "ids")))
        yield to_record_batch(_scatter_contributions(block, cuts, 0, ranks, ranks > 0))


def share_ranks(
    parcels: pa.Table, block: pa.Table, cuts: np.ndarray, reset: float
) -> pa.Table:
    """Scatter the full updated rank of each vertex that received a contribution."""
    if not len(parcels):
        return parcels
    incoming = _sum_incoming_messages(parcels, get_block_array(block, "ids"), 0)[0]
    return pa.Table.from_batches(
        [
            to_record_batch(
                _scatter_contributions(
                    block, cuts, 0, reset + (1 - reset) * incoming, incoming > 0
                )
            )
        ]
    )


def report_block(
    parcels: pa.Table, block: pa.Table, cuts: np.ndarray, names: Sequence[str]
) -> pa.Table:
    """Return each reached vertex's ``id``, with its total gain and latest delta per score in the columns ``names``."""
    if not len(block) or not len(parcels):
        return pa.table(
            [np.zeros(0, np.int64), *np.zeros((len(names), 0))], ["id", *names]
        )
    ids, columns = get_block_array(block, "ids"), []
    for score in range(len(names) // 2):
        incoming, prior_gains = _sum_incoming_messages(parcels, ids, score)
        columns += [prior_gains + incoming, incoming]
    output_mask = np.any(
        [column != 0 for column in columns], axis=0
    ) & owned_vertex_mask(block, cuts)
    return pa.table([column[output_mask] for column in (ids, *columns)], ["id", *names])
