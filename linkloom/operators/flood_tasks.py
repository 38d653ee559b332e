"""Executor-side label propagation and arc endpoint label lookups for the blocks of a packed graph.

Spark serializes this module with the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.operators.rank_tasks import (
    build_messages,
    get_block_array,
    to_record_batch,
    chunks,
    distinct,
    iter_blocks,
    pack,
    owned_vertex_mask,
    concat_ranges,
    unpack,
)

# Message types: incoming labels for a block's vertices, its stored labels, and target lookup requests and responses.
SENT, _KEPT, _QUESTION, _ANSWER = range(4)
_ROWS_PER_BATCH = 1 << 16


def list_degrees(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, degree)`` batches with the out-degree of each vertex, emitted only by its owning block."""
    for block in iter_blocks(batches):
        is_owned = owned_vertex_mask(block, cuts)
        yield pa.record_batch(
            {
                "id": get_block_array(block, "ids")[is_owned],
                "degree": get_block_array(block, "degrees")[is_owned],
            }
        )


def deal_labels(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route rows of a vertex id and its 64-bit labels to the blocks that contain the vertex."""
    for columns in chunks(batches):
        order = np.argsort(columns[0])
        yield to_record_batch(
            build_messages(cuts, 0, SENT, *(column[order] for column in columns))
        )


def _min_by_vertex(
    parcels: pa.Table, kind: int, ids: np.ndarray, columns: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ids`` present in messages of type ``kind``, and each id's minimum value per column."""
    has_label = np.zeros(len(ids), bool)
    labels = np.full((columns, len(ids)), np.iinfo(np.int64).max)
    for payload in parcels["data"].filter(pc.equal(parcels["score"], kind)):
        vertex_ids, *value_columns = unpack(payload.as_py(), *[np.int64] * columns)
        has_label[places := np.searchsorted(ids, vertex_ids)] = True
        for column, values in zip(labels, value_columns):
            np.minimum.at(column, places, values)
    return has_label, labels


def _update_min_labels(
    has_label: np.ndarray,
    labels: np.ndarray,
    places: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Update ``labels`` in place with the minimum candidate per index; return the indices with a new or lower label."""
    should_update = (candidates < labels[places]) | ~has_label[places]
    np.minimum.at(labels, places[should_update], candidates[should_update])
    has_label[updated_indices := distinct(places[should_update])] = True
    return updated_indices


def flood_block(parcels: pa.Table, block: pa.Table, cuts: np.ndarray) -> pa.Table:
    """Propagate incoming labels within the block to convergence; return its label state and outgoing messages."""
    if SENT not in parcels["score"].to_numpy():
        return parcels
    ids, targets, fanouts = (
        get_block_array(block, name) for name in ("ids", "targets", "fanouts")
    )
    offsets = np.cumsum(fanouts) - fanouts
    places = get_block_array(block, "places", np.int32)
    local_indices = np.searchsorted(ids, targets).clip(max=len(ids) - 1)
    # A vertex on a block boundary is updated by message, so every block that contains it receives the label.
    is_local = (ids[local_indices] == targets) & (
        np.searchsorted(cuts, targets) == np.searchsorted(cuts, targets, "right")
    )

    (has_label, (labels,)), (has_incoming, (incoming_labels,)) = (
        _min_by_vertex(parcels, kind, ids) for kind in (_KEPT, SENT)
    )
    target_has_label, (target_labels,) = _min_by_vertex(parcels[:0], SENT, targets)
    frontier = _update_min_labels(
        has_label, labels, np.flatnonzero(has_incoming), incoming_labels[has_incoming]
    )
    while len(frontier):
        lengths = fanouts[frontier]
        updated_targets = _update_min_labels(
            target_has_label,
            target_labels,
            places[concat_ranges(offsets[frontier], lengths)],
            np.repeat(labels[frontier], lengths),
        )
        local_targets = updated_targets[is_local[updated_targets]]
        frontier = _update_min_labels(
            has_label,
            labels,
            local_indices[local_targets],
            target_labels[local_targets],
        )

    state_message = (
        block["block"][0].as_py(),
        0,
        _KEPT,
        pack(ids[has_label], labels[has_label]),
    )
    is_outgoing = target_has_label & ~is_local
    return pa.Table.from_batches(
        [
            to_record_batch(
                [
                    state_message,
                    *build_messages(
                        cuts, 0, SENT, targets[is_outgoing], target_labels[is_outgoing]
                    ),
                ]
            )
        ]
    )


def report_labels(parcels: pa.Table, block: pa.Table, cuts: np.ndarray) -> pa.Table:
    """Return ``(id, label, changed)`` for each reached vertex; ``changed`` marks labels not yet propagated."""
    ids = get_block_array(block, "ids")
    (has_label, (labels,)), (has_incoming, (incoming_labels,)) = (
        _min_by_vertex(parcels, kind, ids) for kind in (_KEPT, SENT)
    )
    changed = np.zeros(len(ids), bool)
    changed[
        _update_min_labels(
            has_label,
            labels,
            np.flatnonzero(has_incoming),
            incoming_labels[has_incoming],
        )
    ] = True
    return pa.table({"id": ids, "label": labels, "changed": changed}).filter(
        has_label & owned_vertex_mask(block, cuts)
    )


def ask_for_targets(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Request the labels of each arc target from the block that owns it."""
    for block in iter_blocks(batches):
        block_id, targets = block["block"][0].as_py(), get_block_array(block, "targets")
        targets_by_owner = np.split(targets, np.searchsorted(targets, cuts, "right"))
        yield to_record_batch(
            (owner_id, block_id, _QUESTION, pack(ids))
            for owner_id, ids in enumerate(targets_by_owner)
            if len(ids)
        )


def answer_block(parcels: pa.Table, block: pa.Table, columns: int) -> pa.Table:
    """Store the block's incoming labels and respond to each lookup request with the requested labels."""
    ids = get_block_array(block, "ids")
    has_label, labels = _min_by_vertex(parcels, SENT, ids, columns)
    messages = [
        (
            block["block"][0].as_py(),
            0,
            _KEPT,
            pack(ids[has_label], *labels[:, has_label]),
        )
    ]
    for request in parcels.filter(pc.equal(parcels["score"], _QUESTION)).to_pylist():
        requested_indices = np.searchsorted(ids, unpack(request["data"])[0])
        labeled_indices = requested_indices[has_label[requested_indices]]
        messages.append(
            (
                request["sender"],
                0,
                _ANSWER,
                pack(ids[labeled_indices], *labels[:, labeled_indices]),
            )
        )
    return pa.Table.from_batches([to_record_batch(messages)])


def report_arcs(parcels: pa.Table, block: pa.Table, names: Sequence[str]) -> pa.Table:
    """Return arcs between labeled vertices, with columns ``names``: source, target, source labels, target labels."""
    ids = get_block_array(block, "ids")
    targets = get_block_array(block, "targets")
    columns = len(names) // 2 - 1
    src_has_label, src_labels = _min_by_vertex(parcels, _KEPT, ids, columns)
    dst_has_label, dst_labels = _min_by_vertex(parcels, _ANSWER, targets, columns)
    src, dst = np.repeat(
        np.arange(len(ids)), get_block_array(block, "fanouts")
    ), get_block_array(block, "places", np.int32)
    both_labeled = src_has_label[src] & dst_has_label[dst]
    src, dst = src[both_labeled], dst[both_labeled]
    labels = [
        *(column[src] for column in src_labels),
        *(column[dst] for column in dst_labels),
    ]
    arcs = pa.table([ids[src], targets[dst], *labels], names)
    return pa.Table.from_batches(arcs.to_batches(_ROWS_PER_BATCH), arcs.schema)
