"""Vectorized word tokenization and hashing for UTF-8 texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np

from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, row_sums

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII uppercase bytes (A-Z)."""
    return data - np.uint8(ord("A")) < 26


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in each text."""
    return RaggedArray(
        texts.values + is_uppercase(texts.values) * np.uint8(0x20), texts.offsets
    )


def _is_run_continuation(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag bytes where ``mask`` is also set for the previous byte of the same text. Includes a trailing False."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    return is_continuation


def collapse_whitespace(texts: RaggedArray) -> RaggedArray:
    """Replace each run of whitespace with a single space."""
    space_mask = _is_space(texts.values)
    drop_idx = np.flatnonzero(_is_run_continuation(space_mask, texts.offsets))
    data = np.maximum(texts.values, space_mask * np.uint8(0x20))
    return RaggedArray(
        np.delete(data, drop_idx),
        texts.offsets - np.searchsorted(drop_idx, texts.offsets),
    )


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize the texts, returning all words in order and each text's offset into those words."""
    in_word = ~_is_space(texts.values)
    is_boundary = ~_is_run_continuation(in_word, texts.offsets)
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    return RaggedArray(
        texts.values[in_word], lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, texts.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_words(words: RaggedArray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    chunks = sliding_uint64(words.values)
    starts = words.offsets[:-1]
    lengths = words.lengths
    hashes = mix64(
        chunks[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail = chunks[starts[word_idx] + byte_offsets] & _PREFIX_MASKS.take(
        lengths[word_idx] - byte_offsets, mode="clip"
    )
    hashes[long_idx] += row_sums(
        mix64(tail ^ mix64(byte_offsets)), lengths_to_offsets(counts), np.uint64
    )
    return mix64(hashes)


def hash_windows(hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    """Combine each text's word hashes into one hash per n-gram of ``ngram_size`` words."""
    num_windows = max(len(hashes.values) - ngram_size + 1, 0)
    windows = hashes.values[:num_windows].copy()
    for shift in range(1, ngram_size):
        windows *= _GOLDEN_GAMMA
        windows += hashes.values[shift : shift + num_windows]
    num_ngrams = np.maximum(hashes.lengths - ngram_size + 1, 0)
    return RaggedArray(
        mix64(windows[concat_ranges(hashes.offsets[:-1], num_ngrams)]),
        lengths_to_offsets(num_ngrams),
    )
