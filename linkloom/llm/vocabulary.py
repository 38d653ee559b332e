"""Exact byte-pair encoding (BPE) with end-of-word suffixes, using a vocabulary loaded from a ``tokenizers`` file."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, row_sums
from linkloom.llm.words import split_words

# The pre-tokenizer pattern and normalizers a tokenizer file must declare. They ensure no token spans whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Cyrillic and common punctuation: always in NFC, and classified the same way in every Unicode version.
_STABLE_CHARACTERS = "!-~¡-ɏЀ-ҁ‐-‧"

_MAX_VECTORIZED_WORD_LENGTH = 128
_REMOVED = -1


def _bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a vocabulary."""
    fallback_codepoints = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_codepoints)
        )
        for byte in range(256)
    ]


def _build_stable_pattern() -> str:
    """Build the word pattern for lowercased stable characters, expanding Unicode classes for faster matching."""
    stable_chars = re.findall(
        f"[{_STABLE_CHARACTERS}]",
        "".join(map(chr, range(ord(max(_STABLE_CHARACTERS)) + 1))),
    )
    lowered = sorted(set("".join(stable_chars).lower()))
    letters, numbers = (
        "".join(char for char in lowered if unicodedata.category(char)[0] == category)
        for category in "LN"
    )
    return _WORD_PATTERN.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)


class Vocabulary:
    """The tokens and merge rules of a lowercasing BPE tokenizer that uses end-of-word suffixes and drops whitespace."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        pipeline_config = (
            (spec["normalizer"] or {}).get("normalizers"),
            steps[0].get("pattern"),
            spec["decoder"],
        )
        if not suffix or pipeline_config != (
            _NORMALIZERS,
            {"Regex": _WORD_PATTERN},
            None,
        ):
            raise ValueError(
                f"not a lower-casing byte-pair tokenizer with word ends: {path}"
            )
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = model["vocab"] | self.specials
        self.tokens = pa.array(sorted(ids, key=ids.get))
        self._byte_ids = np.array(
            [[ids[char + end] for char in _bytes_to_unicode()] for end in ("", suffix)]
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in model["merges"]]
        )
        self._merged = np.array([ids[left + right] for left, right in model["merges"]])
        self._word_or_line_end = f"\n|{_build_stable_pattern()}"
        self._special_pattern = "|".join(map(re.escape, self.specials)) or r"[^\s\S]"

    def _split_slowly(self, chunks: list[bytes]) -> list[bytes]:
        """Pre-tokenize each chunk into space-separated words using the ``tokenizers`` library's Unicode tables."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)

        def pre_tokenize(part: str) -> list[str]:
            if part in self.specials:
                return [part]
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]

        parts_per_chunk = (
            re.split(f"({self._special_pattern})", chunk.decode(errors="replace"))
            for chunk in chunks
        )
        return [
            " ".join(word for part in parts for word in pre_tokenize(part)).encode()
            for parts in parts_per_chunk
        ]

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized words in whitespace-free byte chunks, and the offset of each chunk's first word."""
        use_fast_path = pc.match_substring_regex(
            chunks.view(pa.large_string()), f"^[{_STABLE_CHARACTERS}]*$"
        )
        use_fast_path = pc.and_not(
            use_fast_path, pc.match_substring_regex(chunks, self._special_pattern)
        )
        fast_chunks = RaggedArray.of_bytes(chunks.filter(use_fast_path))
        lines = (
            np.insert(fast_chunks.values, fast_chunks.offsets[1:], ord("\n"))
            .tobytes()
            .decode()
            .lower()
        )
        fast_words = pa.array(
            [" ".join(re.findall(self._word_or_line_end, lines))], pa.large_binary()
        )
        pre_tokenized = pc.replace_with_mask(
            chunks, use_fast_path, pc.split_pattern(fast_words, "\n").flatten()
        )
        if len(slow_chunks := chunks.filter(pc.invert(use_fast_path))):
            slow_words = pa.array(
                self._split_slowly(slow_chunks.to_pylist()), pa.large_binary()
            )
            pre_tokenized = pc.replace_with_mask(
                pre_tokenized, pc.invert(use_fast_path), slow_words
            )
        words, chunk_offsets = split_words(RaggedArray.of_bytes(pre_tokenized))
        return words.to_binary(), chunk_offsets

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length using a heap of candidate pairs."""
        symbols, heap = [*symbols, _REMOVED], []
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_rank(pos: int) -> int | None:
            return (
                self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0
                else None
            )

        def push_pairs(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_pairs(*range(len(symbols) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), _REMOVED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pairs(prev_pos[pos], pos)
        return symbols[:-1]

    def _merge_together(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE, merging each word's lowest-rank pair (leftmost on ties) until none remain.

        No merge rule has an end-of-word symbol on its left, so pairs that span two words never merge.
        """
        symbols = np.append(symbols, len(self.tokens))
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def get_priorities(pos: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(symbols[pos] << 32 | symbols[next_pos[pos]])
            return (ranks << 32 | pos).view(np.uint64)

        # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
        priorities = get_priorities(positions)
        while len(starts):
            best = np.minimum.reduceat(priorities, starts).view(np.int64)
            starts, best = starts[best >= 0], best[best >= 0]
            pos = best & 0xFFFFFFFF
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos], priorities[removed_pos] = (
                self._merged[best >> 32],
                _REMOVED,
                2**64 - 1,
            )
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            changed_pos = np.concatenate([prev_pos[pos], pos])
            priorities[changed_pos] = get_priorities(changed_pos)
        return symbols[:-1]

    def merge(self, words: pa.Array) -> RaggedArray:
        """Encode each normalized word as token ids by applying the merges in rank order."""
        word_bytes = RaggedArray.of_bytes(words)
        symbols = self._byte_ids[0, word_bytes.values]
        offsets = word_bytes.offsets
        last_pos = word_bytes.offsets[1:] - 1
        symbols[last_pos] = self._byte_ids[1, word_bytes.values[last_pos]]
        is_special = pc.is_in(words, pa.array(self.specials, words.type)).to_numpy(
            zero_copy_only=False
        )
        for i in np.flatnonzero(
            is_special | (word_bytes.lengths > _MAX_VECTORIZED_WORD_LENGTH)
        ):
            word_symbols = symbols[offsets[i] : offsets[i + 1]]
            if is_special[i]:
                word_symbols[:-1], word_symbols[-1] = (
                    _REMOVED,
                    self.specials[words[i].as_py().decode()],
                )
            else:
                word_symbols[:] = self._merge_one(word_symbols.tolist())
        symbols = self._merge_together(symbols, offsets[:-1])
        keep_mask = symbols != _REMOVED
        return RaggedArray(
            symbols[keep_mask].astype(np.int32),
            lengths_to_offsets(row_sums(keep_mask, offsets)),
        )
