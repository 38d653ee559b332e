"""Index-level and answer-level skipping for an exact set similarity join (Wang et al., 2017), run within tasks.

Index-level skipping splits each posting list into blocks of equal set size, sorted by the token's position in
its set. A block scan stops at the first entry whose position rules out the required overlap. Answer-level
skipping delta-encodes each set against a similar pivot set and derives its overlaps from the pivot's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from linkloom.llm.ragged import (
    RaggedArray,
    split_by_size,
    concat_ranges,
    row_sums,
    mark_run_starts,
)

# Total match weight required for a candidate pair. Divisible by every possible required match count.
MATCH_WEIGHT_THRESHOLD = 12
_WORK_ITEMS = 1 << 19
_PRODUCT_COLUMNS = 2048


def _ceil_multiply(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes.astype(np.int64) * ratio.numerator // ratio.denominator)


def min_overlap(
    threshold: Fraction, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the minimum intersection size for two sets to meet the Jaccard ``threshold``."""
    return _ceil_multiply(threshold / (1 + threshold), left_size + right_size)


def _extra_matches(overlap: np.ndarray) -> np.ndarray:
    """Return the number of extra prefix tokens and required matches (0-3), which prune false positives for large sets."""
    return np.minimum(overlap // 32, 3)


def prefix_lengths(threshold: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return the prefix length to index for each set so that no similar pair is missed."""
    return np.minimum(
        sizes - _ceil_multiply(threshold, sizes) + 1 + _extra_matches(sizes), sizes
    )


def _index(entries: np.ndarray) -> np.ndarray:
    """Sort ``list, size, family, position`` entries into blocks, dropping posting lists with only one family."""
    entries = entries[:, np.argsort(entries[0])]
    is_list_start = mark_run_starts(entries[0])
    entries[0] = np.cumsum(is_list_start)
    entries = entries[
        :,
        np.isin(
            entries[0],
            entries[0][mark_run_starts(entries[2]) & ~is_list_start],
            kind="table",
        ),
    ]
    entries = entries[:, np.lexsort(entries[::-1])]
    entries = entries[:, mark_run_starts(*entries[:3])]
    return entries[:, np.lexsort(entries[[3, 1, 0]])]


def probe_posting_lists(
    threshold: Fraction, entries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(lower family, higher family, weight)`` matches from ``list, size, family, position`` entries."""
    list_ids, sizes, families, positions = _index(entries)
    is_block_start = mark_run_starts(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    first_block = np.searchsorted(
        (list_ids << 32 | sizes)[block_starts],
        list_ids << 32 | _ceil_multiply(threshold, sizes),
    )
    n_blocks = block_ids - first_block + 1
    sort_keys = block_ids << 32 | positions
    for probes in split_by_size(n_blocks, _WORK_ITEMS):
        probe = np.repeat(np.arange(probes.start, probes.stop), n_blocks[probes])
        block = concat_ranges(first_block[probes], n_blocks[probes])
        start = block_starts[block]
        required = min_overlap(threshold, sizes[probe], sizes[start])
        extra = _extra_matches(required)
        stop = np.searchsorted(
            sort_keys, block << 32 | (sizes[start] - required + extra), "right"
        )
        counts = np.where(
            positions[probe] <= sizes[probe] - required + extra,
            np.minimum(stop, probe) - start,
            0,
        )
        for chunk in split_by_size(counts, _WORK_ITEMS):
            left = np.repeat(families[probe[chunk]], counts[chunk])
            right = families[concat_ranges(start[chunk], counts[chunk])]
            weight = np.repeat(
                MATCH_WEIGHT_THRESHOLD // (1 + extra[chunk]), counts[chunk]
            )
            is_distinct = left != right
            yield np.minimum(left, right)[is_distinct], np.maximum(left, right)[
                is_distinct
            ], weight[is_distinct]


def _contains(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )


@dataclass(frozen=True)
class Tile:
    """Non-empty sets encoded as a sorted ``pivot`` set and each set's symmetric difference from it."""

    pivot: np.ndarray
    changes: RaggedArray

    @classmethod
    def of(cls, sets: RaggedArray) -> Tile:
        """Build a tile from sorted ``sets``, using the one that differs least from the others as the pivot."""
        _, codes, token_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        members = list(sets)
        pivot = members[
            row_sums(2 * token_counts[codes] - len(sets), sets.offsets).argmax()
        ]
        changes = [np.setxor1d(member, pivot, assume_unique=True) for member in members]
        return cls(pivot, RaggedArray.of_rows(changes, np.uint64))

    @cached_property
    def _signs(self) -> np.ndarray:
        return np.where(_contains(self.pivot, self.changes.values), -1, 1)

    def _per_set(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values, self.changes.offsets)

    def _corrections(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``tokens`` minus the pivot's overlap with them."""
        return self._per_set(self._signs * _contains(tokens, self.changes.values))

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.changes), len(tokens)), np.float32)
        mask = _contains(tokens, self.changes.values)
        matrix[
            self.changes.owners[mask],
            np.searchsorted(tokens, self.changes.values[mask]),
        ] = self._signs[mask]
        return matrix

    def links(self, other: Tile, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of pairs from this tile and ``other`` that meet ``threshold``, excluding self-pairs."""
        sizes, other_sizes = (
            len(tile.pivot) + tile._per_set(tile._signs) for tile in (self, other)
        )
        required = min_overlap(threshold, sizes[:, None], other_sizes)
        pivot_overlaps = _contains(self.pivot, other.pivot).sum() + other._corrections(
            self.pivot
        )
        is_candidate = (
            pivot_overlaps + self._per_set(self._signs > 0)[:, None] >= required
        )
        if other is self:
            np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            return is_candidate
        overlaps = pivot_overlaps + self._corrections(other.pivot)[:, None]
        changed_tokens, token_counts = np.unique(
            self.changes.values, return_counts=True
        )
        shared_tokens = (
            changed_tokens[token_counts > 1]
            if other is self
            else np.intersect1d(changed_tokens, other.changes.values)
        )
        for start in range(0, len(shared_tokens), _PRODUCT_COLUMNS):
            tokens = shared_tokens[start : start + _PRODUCT_COLUMNS]
            overlaps += (
                self._change_matrix(tokens) @ other._change_matrix(tokens).T
            ).astype(np.int64)
        return is_candidate & (overlaps >= required)
