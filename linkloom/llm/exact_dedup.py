"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on content, so identical passages produce identical chunks regardless of offset. Each
document is represented by its recipe, the ordered list of its chunk IDs. Different recipes imply different texts.
Chunks are shuffled only for documents that share a recipe, to rule out chunk ID collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, map_batches, map_texts, iter_text_slices
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from linkloom.llm.tables import (
    filter_by_verdicts,
    mark_first_per_group,
    snapshot_with_row_ids,
    row_key,
)
from linkloom.llm.words import sliding_uint64, collapse_whitespace
from linkloom.operators.presence import build_bloom_filter
from linkloom.runtime.scratch import snapshot, tidy

_WINDOW_BYTES = 8
# An odd multiplier that mixes every byte of a window into the high bits of the product.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_chunks(
    texts: RaggedArray, chunk_bytes: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return all content-defined chunks in order, and each text's offset into the chunk array.

    A chunk ends after a window whose hash is below a threshold, unless the previous candidate boundary is too
    close, as in repetitive text. Chunks longer than ``8 * chunk_bytes`` are split at that length.
    """
    is_candidate = sliding_uint64(texts.values)[
        :-_WINDOW_BYTES
    ] * _HASH_MULTIPLIER < np.uint64((2**64 - 1) // chunk_bytes)
    ends = np.flatnonzero(is_candidate) + _WINDOW_BYTES
    text_start = texts.offsets[np.searchsorted(texts.offsets, ends) - 1]
    distance = np.minimum(np.diff(ends, prepend=0), ends - text_start)
    boundaries = np.union1d(
        ends[distance >= max(_WINDOW_BYTES, chunk_bytes // 8)], texts.offsets
    )
    max_chunk_bytes = 8 * chunk_bytes
    chunk_counts = -(-np.diff(boundaries) // max_chunk_bytes)
    starts = np.repeat(boundaries[:-1], chunk_counts) + max_chunk_bytes * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return (
        RaggedArray(texts.values, np.append(starts, boundaries[-1])),
        lengths_to_offsets(chunk_counts)[np.searchsorted(boundaries, texts.offsets)],
    )


def _fingerprint_chunks(chunks: RaggedArray, id_bytes: int) -> pa.Array:
    return pa.array(
        [hashlib.blake2b(chunk, digest_size=id_bytes).digest() for chunk in chunks],
        pa.binary(),
    )


def distinct_chunks(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Return ``(chunk_id, chunk)`` for each distinct chunk of the normalized texts."""

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches):
            chunks, _ = split_into_chunks(collapse_whitespace(texts), chunk_bytes)
            yield _fingerprint_chunks(chunks, id_bytes), chunks.to_binary()

    return map_batches(
        docs.select("text"), chunk_batches, "chunk_id binary, chunk binary"
    ).distinct()


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Return ``(row_key, recipe, text_sha256)`` per document. A recipe's chunks concatenate to the normalized text."""

    def fingerprint_texts(texts: RaggedArray) -> Columns:
        normalized = collapse_whitespace(texts)
        chunks, chunk_offsets = split_into_chunks(normalized, chunk_bytes)
        recipes = pa.LargeListArray.from_arrays(
            chunk_offsets, _fingerprint_chunks(chunks, id_bytes)
        )
        return recipes, [hashlib.sha256(text).hexdigest() for text in normalized]

    return map_texts(
        docs.select(row_key(), "text"),
        fingerprint_texts,
        "recipe array<binary>, text_sha256 string",
        ["row_key"],
    )


def find_collision_free_id_bytes(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> int:
    """Return an ID length of at least ``id_bytes`` with no hash collisions, verified by comparing chunk bytes."""
    while (
        not distinct_chunks(docs, chunk_bytes, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        id_bytes += 4
    return id_bytes


@tidy
def _mark_duplicates(docs: DataFrame, chunk_bytes: int, id_bytes: int) -> DataFrame:
    has_shared_recipe = F.col("group_size") > 1
    # A single binary value sorts and compares much faster than an array of IDs.
    flat_recipe = F.unhex(
        F.array_join(F.transform("recipe", lambda chunk_id: F.hex(chunk_id)), "")
    )
    while True:
        recipes = snapshot_with_row_ids(
            build_chunk_recipes(docs, chunk_bytes, id_bytes).withColumn(
                "recipe", flat_recipe
            )
        )
        marked = snapshot(
            mark_first_per_group(recipes, "recipe").drop("recipe"),
            shared=F.count_if(has_shared_recipe),
        )
        if not marked.metrics["shared"]:
            return marked.df
        may_be_duplicate = build_bloom_filter(
            marked.df.filter(has_shared_recipe),
            F.col("row_key"),
            marked.metrics["shared"],
        )
        prev_id_bytes = id_bytes
        id_bytes = find_collision_free_id_bytes(
            docs.filter(may_be_duplicate(row_key())), chunk_bytes, id_bytes
        )
        if id_bytes == prev_id_bytes:
            return marked.df


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row, keeping the lowest ID among duplicates.

    Full texts are compared after collapsing each whitespace run to one space, and null text is treated as empty.
    Exactly one row per group is kept, even among identical rows. Null IDs sort last. Empty input returns no rows.
    """
    return _mark_duplicates(docs, chunk_bytes, id_bytes).select(
        F.col("row_key.id").alias("doc_id"),
        F.col("first_key.id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_by_verdicts(
        docs, row_key(), _mark_duplicates(docs, chunk_bytes, id_bytes)
    )
