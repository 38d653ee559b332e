"""Word shingling and document similarity settings."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from linkloom.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    row_sums,
    mark_run_starts,
)
from linkloom.llm.words import hash_windows, hash_words, lower_ascii, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The other fields only affect performance, never the result: ``2**counter_bits`` counters order the shingles,
    posting lists longer than ``list_entries`` are split, and a tile holds about ``tile_sets`` sets.
    """

    width: int = 5
    threshold: float = 0.8
    counter_bits: int = 22
    list_entries: int = 1_000
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so floating-point error cannot exclude pairs on the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def sort_rows(rows: RaggedArray) -> RaggedArray:
    """Sort each row in place."""
    for row in rows:
        row.sort()
    return rows


def build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. Short non-empty texts are padded to one shingle."""
    words, text_offsets = split_words(lower_ascii(texts))
    word_counts = np.diff(text_offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(hash_words(words), np.repeat(text_offsets[1:], padding), 0)
    shingles = sort_rows(
        hash_windows(
            RaggedArray(hashes, lengths_to_offsets(word_counts + padding)), width
        )
    )
    is_distinct = mark_run_starts(shingles.values, shingles.owners)
    return RaggedArray(
        shingles.values[is_distinct],
        lengths_to_offsets(row_sums(is_distinct, shingles.offsets)),
    )
