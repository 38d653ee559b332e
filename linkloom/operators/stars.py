"""Map-side combine for connected components: each task reduces its edges to star graphs with the same connectivity.

This module has no imports from the package, so Spark can serialize it with the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def find_component_roots(
    num_vertices: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component, given the edges ``(one, other)``."""
    root = np.arange(num_vertices)
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        roots_differ = root[one] != root[other]
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
    return root


def _contract_to_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[col] for col in ("src", "dst") for batch in chunk]
    ).dictionary_encode()
    ids = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(ids), np.int64)
    priorities[codes] = np.concatenate(
        [batch[f"{col}_priority"] for col in ("src", "dst") for batch in chunk]
    )

    by_priority = np.argsort(priorities)
    root = find_component_roots(
        len(ids), *np.argsort(by_priority)[codes].reshape(2, -1)
    )
    leaves = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        [ids.take(by_priority[leaves]), ids.take(by_priority[root[leaves]])],
        ["src", "dst"],
    )


def star_batches(
    edges: Iterable[pa.RecordBatch], chunk_bytes: int = 64 << 20
) -> Iterator[pa.RecordBatch]:
    """Contract ``(src, dst, src_priority, dst_priority)`` batches to ``(src, dst)`` star edges in bounded chunks.

    Each vertex is linked to the lowest-priority vertex of its connected component within the chunk.
    """
    chunk, buffered_bytes = [], 0
    for batch in edges:
        chunk.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield _contract_to_stars(chunk)
            chunk, buffered_bytes = [], 0
    if chunk:
        yield _contract_to_stars(chunk)
