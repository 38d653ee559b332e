"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each input character is an arc in a lattice. Ambiguous characters get extra arcs for letter substitution or
deletion. Viterbi decoding finds the lowest-cost path under the channel model and a character 4-gram model of
the corpus. All paths converge to the same state after three unambiguous characters, so only the spans around
ambiguous characters are decoded, vectorized across each batch slice. Costs are in hundredths of a nat.

A separator run of any width between two word fragments is decoded as a single space whose deletion cost grows with
the width. The model therefore scores whether there is a word boundary, not how unlikely the run itself is. A run is
evidence of obfuscation only between two single letters, where each separator is deleted and charged individually.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.batches import count_buckets, map_texts
from linkloom.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mark_run_starts,
)

# Candidate letter substitutions for each digit or symbol.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*~,/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Model alphabet: whitespace, a to z, any digit, any other non-letter, and three buckets for other letters.
_SPACE = 0
_DIGIT = 27
_SIGN = 28
_OTHER_LETTERS = 29
_SYMBOLS = 32
_CONTEXT_LENGTH = 3
_NUM_STATES = _SYMBOLS**_CONTEXT_LENGTH

_AS_WRITTEN, _SKIP = 0, 3
_CLOSED = -1
_LEET_COST, _LITERAL_COST = 100, 250
_DOUBLE_COST, _REPEAT_COST = 800, 50
_SPACING_COST = 100
_SPLIT_COST = 400
_BLANK_SPLIT_COST = 1000
# Added for each doubling of a gap's width.
_WIDTH_COST = 50
# Long spans are decoded in segments, with a margin on each side to let competing paths converge.
_PART, _MARGIN = 768, 128
# Enough bits to hold the cost of any path through one decoding window.
_SCORE_BITS = 22


def _char_to_symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    if unicodedata.category(char)[0] in "LM":
        return _OTHER_LETTERS + ord(char) % 3
    return _SPACE if char.isspace() else _DIGIT if char.isdigit() else _SIGN


# Lookup tables indexed by code point. Higher code points are clipped to the last entry.
_SYMBOL_TABLE = np.array(
    [_char_to_symbol(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)
_IS_LETTER = ~np.isin(_SYMBOL_TABLE, (_SPACE, _DIGIT, _SIGN))
_IS_SEPARATOR = np.isin(np.arange(1 << 16), [*map(ord, SEPARATORS)])
_LEET_INDEX = np.zeros(1 << 16, np.uint8)
_LEET_INDEX[[*map(ord, LEETSPEAK)]] = np.arange(1, len(LEETSPEAK) + 1)
_IS_WORD_CHAR = _IS_LETTER | (_LEET_INDEX > 0)
_LEET_SUBSTITUTIONS = np.array(
    [[*map(ord, letters.ljust(2, "\0"))] for letters in ("", *LEETSPEAK.values())],
    np.uint32,
)


def _to_padded_code_points(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with a full context of newline padding around each text, and the padding offsets."""
    lowered = [text.tobytes().decode(errors="replace").lower() for text in texts]
    joined = ("\n" * _CONTEXT_LENGTH).join(["", *lowered, ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) + _CONTEXT_LENGTH for text in lowered]
    )


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of each run of True values. ``mask`` must begin and end with False."""
    return (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T


class _WideGaps(NamedTuple):
    """Collapsed separator runs: each one's new position, its original width, and whether it contained a space."""

    places: np.ndarray
    widths: np.ndarray
    has_blank: np.ndarray

    def as_written(self, places: np.ndarray) -> np.ndarray:
        """Map positions in the collapsed text to their start positions in the original text."""
        return (
            places
            + lengths_to_offsets(self.widths - 1)[np.searchsorted(self.places, places)]
        )


def _collapse_wide_gaps(original: np.ndarray) -> tuple[np.ndarray, _WideGaps]:
    """Collapse each multi-separator gap between word fragments to one space, unless both are single letters."""
    is_separator = _IS_SEPARATOR.take(original, mode="clip")
    starts, ends = _find_runs(is_separator[:-1] & is_separator[1:])
    collapsible = _IS_WORD_CHAR.take(
        original[starts - 1], mode="clip"
    ) & _IS_WORD_CHAR.take(original[ends + 1], mode="clip")
    collapsible &= _IS_WORD_CHAR.take(
        original[starts - 2], mode="clip"
    ) | _IS_WORD_CHAR.take(original[ends + 2], mode="clip")
    starts, widths = starts[collapsible], (ends + 1 - starts)[collapsible]
    has_space = (
        row_sums(
            original[concat_ranges(starts, widths)] == ord(" "),
            lengths_to_offsets(widths),
        )
        > 0
    )
    chars = np.delete(original, concat_ranges(starts + 1, widths - 1))
    positions = starts - lengths_to_offsets(widths - 1)[:-1]
    chars[positions] = ord(" ")
    return chars, _WideGaps(positions, widths, has_space)


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode the 4-gram ending at each position as a single integer."""
    ngrams = symbols.astype(np.int32)
    ngrams[1:] += ngrams[:-1] * _SYMBOLS
    ngrams[2:] += ngrams[:-2] * _SYMBOLS**2
    return ngrams


def _viterbi_decode(
    ngram_costs: np.ndarray,
    emissions: np.ndarray,
    arc_costs: np.ndarray,
    starts: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Return the best path's arc for each lattice row. Spans begin at ``starts``, each in its initial ``state``."""
    is_last = np.zeros(len(arc_costs), bool)
    is_last[starts - 1] = True
    row = starts
    score = np.zeros(len(starts), np.int64)
    backpointers = []
    while len(row):
        parent, arc = np.nonzero(arc_costs[row] != _CLOSED)
        row = row[parent]
        state = state[parent]
        is_skip = arc == _SKIP
        ngram = state * _SYMBOLS + emissions[row, arc]
        score = (
            score[parent]
            + arc_costs[row, arc]
            + np.where(is_skip, 0, ngram_costs[ngram])
        )
        state = np.where(is_skip, state, ngram % _NUM_STATES)
        state_keys = row * _NUM_STATES + np.where(is_last[row], 0, state)
        order = np.argsort(state_keys << _SCORE_BITS | score, kind="stable")
        best = order[mark_run_starts(state_keys[order])]
        finished = best[is_last[row[best]]]
        active = best[~is_last[row[best]]]
        survivors = np.concatenate([active, finished])
        backpointers.append(
            (
                row[finished],
                len(active),
                arc[survivors].astype(np.int8),
                parent[survivors].astype(np.int32),
            )
        )
        row = row[active] + 1
        state = state[active]
        score = score[active]
    best_arcs = np.zeros(len(arc_costs), np.int8)
    path = row
    for finished, active, arc, parent in reversed(backpointers):
        row = np.append(row - 1, finished)
        path = np.append(path, active + np.arange(len(finished)))
        best_arcs[row], path = arc[path], parent[path]
    return best_arcs


def _build_decoding_windows(
    is_span_start: np.ndarray,
) -> tuple[RaggedArray, np.ndarray]:
    """Return the rows of each overlapping window, and the flat index of each row's non-margin occurrence."""
    bounds = np.append(np.flatnonzero(is_span_start), len(is_span_start))
    window_counts = -(-np.diff(bounds) // _PART)
    span_starts = np.repeat(bounds[:-1], window_counts)
    span_stops = np.repeat(bounds[1:], window_counts)
    starts = span_starts + _PART * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    stops = np.minimum(starts + _PART, span_stops)
    low = np.maximum(starts - _MARGIN, span_starts)
    high = np.minimum(stops + _MARGIN, span_stops)
    windows = RaggedArray(
        concat_ranges(low, high - low), lengths_to_offsets(high - low)
    )
    return windows, concat_ranges(windows.offsets[:-1] + starts - low, stops - starts)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model. ``surprise`` holds the surprisal of each 4-gram's last symbol."""

    surprise: np.ndarray

    def _gain_of_skipping(
        self, ngrams: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        gain = self.surprise[ngrams[positions]].astype(np.int32)
        joined_ngrams = ngrams[positions - 1]
        for offset in range(1, _CONTEXT_LENGTH + 1):
            original_ngrams = ngrams[positions + offset]
            joined_ngrams = (joined_ngrams & (_NUM_STATES - 1)) * _SYMBOLS + (
                original_ngrams & (_SYMBOLS - 1)
            )
            gain += self.surprise[original_ngrams] - self.surprise[joined_ngrams]
        return gain

    def _doubts(
        self, chars: np.ndarray, ngrams: np.ndarray, wide_gaps: _WideGaps
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's leetspeak substitution index (0 for none) and its deletion cost."""
        leet_ids = _LEET_INDEX.take(chars, mode="clip")
        in_word = _IS_WORD_CHAR.take(chars, mode="clip")
        starts, stops = _find_runs(in_word)
        gap_starts = stops[:-1]
        widths = starts[1:] - stops[:-1]
        is_single_char = stops - starts == 1
        skip_costs = np.full(len(chars), _CLOSED, np.int16)

        # Most spaces are real word boundaries, so a space is a candidate only if deleting it alone lowers the cost.
        splits = gap_starts[widths == 1]
        spaces = splits[chars[splits] == ord(" ")]
        non_spaces = splits[chars[splits] != ord(" ")]
        skip_costs[
            spaces[self._gain_of_skipping(ngrams, spaces) > _BLANK_SPLIT_COST]
        ] = _BLANK_SPLIT_COST
        skip_costs[non_spaces[_IS_SEPARATOR.take(chars[non_spaces], mode="clip")]] = (
            _SPLIT_COST
        )
        skip_costs[wide_gaps.places] = np.where(
            wide_gaps.has_blank, _BLANK_SPLIT_COST, _SPLIT_COST
        )
        letter_gaps = np.flatnonzero(is_single_char[:-1] & is_single_char[1:])
        gap_positions = concat_ranges(gap_starts[letter_gaps], widths[letter_gaps])
        non_separator_counts = row_sums(
            ~_IS_SEPARATOR.take(chars[gap_positions], mode="clip"),
            lengths_to_offsets(widths[letter_gaps]),
        )
        skip_costs[
            gap_positions[np.repeat(non_separator_counts == 0, widths[letter_gaps])]
        ] = _SPACING_COST

        # Treat standalone numbers and symbols as literals rather than leetspeak.
        word_ids, leet_counts = np.unique(
            np.searchsorted(stops, np.flatnonzero(leet_ids), "right"),
            return_counts=True,
        )
        standalone = word_ids[leet_counts == stops[word_ids] - starts[word_ids]]
        standalone = standalone[
            (skip_costs[starts[standalone] - 1] != _SPACING_COST)
            & (skip_costs[stops[standalone]] != _SPACING_COST)
        ]
        literal_positions = concat_ranges(
            starts[standalone], stops[standalone] - starts[standalone]
        )
        leet_ids[literal_positions], in_word[literal_positions] = 0, False
        skip_costs[starts[standalone] - 1] = skip_costs[stops[standalone]] = _CLOSED
        skip_costs[wide_gaps.places] += (skip_costs[wide_gaps.places] != _CLOSED) * (
            _WIDTH_COST * np.log2(wide_gaps.widths)
        ).astype(np.int16)

        repeats = np.flatnonzero((chars[1:] == chars[:-1]) & in_word[1:]) + 1
        is_double = (chars[repeats - 2] != chars[repeats]) & (
            chars[repeats + 1] != chars[repeats]
        )
        skip_costs[repeats] = np.where(is_double, _DOUBLE_COST, _REPEAT_COST)
        return leet_ids, skip_costs

    def restore(self, texts: RaggedArray) -> RaggedArray:
        """Return the most likely deobfuscation of each text as lowercase code points."""
        original, pad_offsets = _to_padded_code_points(texts)
        chars, wide_gaps = _collapse_wide_gaps(original)
        ngrams = _encode_ngrams(_SYMBOL_TABLE.take(chars, mode="clip"))
        leet_ids, skip_costs = self._doubts(chars, ngrams, wide_gaps)
        needs_decoding = (leet_ids > 0) | (skip_costs != _CLOSED)
        for shift in (1, 2):
            needs_decoding[shift:] |= needs_decoding[:-shift]
        positions = np.flatnonzero(needs_decoding)
        original_positions = wide_gaps.as_written(positions)
        is_span_start = mark_run_starts(
            positions - np.arange(len(positions)),
            np.searchsorted(pad_offsets + _CONTEXT_LENGTH, original_positions, "right"),
        )
        windows, output_indices = _build_decoding_windows(is_span_start)
        rows = positions[windows.values]
        starts = windows.offsets[:-1]

        candidates = np.column_stack(
            [chars[rows], _LEET_SUBSTITUTIONS[leet_ids[rows]], chars[rows]]
        )
        arc_costs = np.where(candidates > 0, np.int16(_LEET_COST), np.int16(_CLOSED))
        arc_costs[:, _AS_WRITTEN], arc_costs[:, _SKIP] = (
            np.where(leet_ids[rows] > 0, _LITERAL_COST, 0),
            skip_costs[rows],
        )
        emissions = _SYMBOL_TABLE.take(candidates, mode="clip")
        best_arcs = _viterbi_decode(
            self.surprise,
            emissions,
            arc_costs,
            starts,
            ngrams[rows[starts] - 1] % _NUM_STATES,
        )[output_indices]

        restored = original.copy()
        is_skip = best_arcs == _SKIP
        restored[original_positions] = np.where(
            best_arcs == _AS_WRITTEN,
            original[original_positions],
            candidates[output_indices, best_arcs],
        )
        skip_positions = concat_ranges(
            original_positions[is_skip],
            wide_gaps.as_written(positions[is_skip] + 1) - original_positions[is_skip],
        )
        drop_positions = np.sort(
            np.append(skip_positions, pad_offsets[:, None] + np.arange(_CONTEXT_LENGTH))
        )
        return RaggedArray(
            np.delete(restored, drop_positions),
            pad_offsets - np.searchsorted(drop_positions, pad_offsets),
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model on all texts, with Witten-Bell smoothing."""

    def extract_ngrams(texts: RaggedArray) -> np.ndarray:
        return _encode_ngrams(
            _SYMBOL_TABLE.take(_to_padded_code_points(texts)[0], mode="clip")
        )[_CONTEXT_LENGTH:]

    counts = count_buckets(docs, extract_ngrams, _NUM_STATES * _SYMBOLS).reshape(
        [_SYMBOLS] * (_CONTEXT_LENGTH + 1)
    )
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for num_marginalized in range(_CONTEXT_LENGTH, -1, -1):
        ngram_counts = counts.sum(axis=tuple(range(num_marginalized)))
        distinct_counts = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + distinct_counts * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + distinct_counts
        )
    return CharacterModel(
        np.minimum(-100 * np.log(probs), 3000).astype(np.int16).ravel()
    )


def to_strings(code_points: RaggedArray) -> pa.Array:
    """Convert rows of code points to an Arrow string array."""
    return pa.array([str(row, "utf-32-le") for row in code_points], pa.string())


def mask_non_letters(code_points: RaggedArray) -> RaggedArray:
    """Replace every non-letter code point with a space."""
    is_letter = _IS_LETTER.take(code_points.values, mode="clip")
    return RaggedArray(
        np.maximum(code_points.values * is_letter, ord(" ")), code_points.offsets
    )


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``(doc_id, restored)`` per row, with the full text lowercased and deobfuscated. Null text becomes empty.

    Spans of more than 768 ambiguous characters are decoded in overlapping windows. The result is still optimal
    unless competing paths fail to converge within 128 characters of a segment boundary.
    """
    return map_texts(
        docs, lambda texts: [to_strings(model.restore(texts))], "restored string"
    )
