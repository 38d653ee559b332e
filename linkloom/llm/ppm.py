"""Score documents with a prediction by partial matching (PPM) language model trained on the corpus itself.

Each byte is predicted from the longest context in which it occurred during training. Every longer context
contributes an escape probability, estimated with method D (Howard, 1993), and its observed bytes are excluded
from the shorter contexts.

The context trie is stored as one table per depth and is never pruned. Each row is an n-gram packed into an
integer: the context bytes, oldest in the least significant position, followed by the predicted byte. Dropping
the least significant byte gives the parent key. A node has at most 256 distinct bytes and 256 children, so
joins and windows over the trie have no hot keys.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, count_keys
from linkloom.llm.lookups import KeyExtractor, Lookup, sum_lookups
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from linkloom.llm.words import (
    sliding_uint64,
    lower_ascii,
    split_words,
    collapse_whitespace,
)
from linkloom.runtime.scratch import materialize, snapshot, tidy

# Normalized text has no newlines, so this byte is safe to use as both start padding and end-of-text marker.
_END_OF_TEXT = b"\n"
_MAX_ORDER = 6


def _extract_ngrams(texts: RaggedArray, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per normalized byte and end-of-text marker, along with per-text offsets."""
    trimmed = pc.ascii_trim(
        collapse_whitespace(lower_ascii(texts)).to_binary().view(pa.large_string()), " "
    )
    normalized = RaggedArray.of_bytes(trimmed)
    marker_positions = np.concatenate(
        [np.repeat(normalized.offsets[:-1], order), normalized.offsets[1:]]
    )
    padded = np.insert(normalized.values, marker_positions, ord(_END_OF_TEXT))
    cross_text_idx = concat_ranges(
        lengths_to_offsets(normalized.lengths + order + 1)[1:] - order,
        np.full(len(normalized), order),
    )
    ngrams = np.delete(
        sliding_uint64(padded)[:-1] & np.uint64(256 ** (order + 1) - 1), cross_text_idx
    )
    return pa.array(ngrams.view(np.int64)), lengths_to_offsets(normalized.lengths + 1)


def _tokenize(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercase words and append an empty end-of-text token."""
    words, text_offsets = split_words(lower_ascii(texts))
    offsets = np.insert(
        words.offsets, text_offsets[1:], words.offsets[text_offsets[1:]]
    )
    return RaggedArray(words.values, offsets).to_binary(), text_offsets + np.arange(
        len(text_offsets)
    )


def _count_key_occurrences(
    docs: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count occurrences of each ``key`` in all documents (``uses``) and in the training split (``seen``)."""

    def count_batch(batch: pa.RecordBatch, texts: RaggedArray) -> Columns:
        keys, text_offsets = extract_keys(texts)
        encoded = keys.dictionary_encode()
        codes = RaggedArray(encoded.indices.to_numpy(), text_offsets)
        counts = np.bincount(codes.values)
        held_out_counts = np.bincount(
            codes.take(np.flatnonzero(batch["held_out"])).values, minlength=len(counts)
        )
        return encoded.dictionary, counts, counts - held_out_counts

    return count_keys(
        docs.select("held_out", "text"),
        count_batch,
        f"key {key_type}, uses long, seen long",
    )


def _log_probability(
    count: Column, total: Column, n_distinct: Column, backoff: Column
) -> Column:
    """Return the method D log10 probability in a context with ``total`` occurrences of ``n_distinct`` bytes.

    Escaping from an empty context has no penalty.
    """
    escape = F.when(n_distinct > 0, F.log10(n_distinct / (2 * total))).otherwise(0.0)
    return F.when(count > 0, F.log10((count - 0.5) / total)).otherwise(escape + backoff)


def _add_context_stats(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add context statistics to ``(key, seen)`` rows.

    ``total`` is the context's training count, ``kinds`` is its number of distinct observed bytes, and
    ``after_escape`` is the backoff log probability for an unseen n-gram.
    """
    window = Window.partitionBy(F.col("key").bitwiseAND(256**depth - 1))
    is_seen = F.col("seen") > 0
    stats = {
        "total": F.sum("seen").over(window),
        "kinds": F.count_if(is_seen).over(window),
    }
    if depth == 0:
        return ngrams.withColumns(stats).withColumn(
            "after_escape", -F.log10(256 - F.col("kinds"))
        )
    parent_key = F.shiftright("key", 8)
    parents = _add_context_stats(
        materialize(
            ngrams.groupBy(parent_key.alias("key")).agg(F.sum("seen").alias("seen"))
        ),
        depth - 1,
    )
    parents = parents.select(
        F.col("key").alias("shorter"), F.struct("*").alias("parent")
    )
    # Every byte seen in a context is also seen in its parent, so the parent's exclusions depend only on this context.
    parent = F.col("parent")
    excluded = F.sum(F.when(is_seen, F.col("parent.seen")).otherwise(0)).over(window)
    joined = (
        ngrams.withColumn("shorter", parent_key)
        .join(parents, "shorter")
        .withColumns(stats | {"excluded": excluded})
    )
    remaining_total = parent.total - F.col("excluded")
    remaining_distinct = parent.kinds - F.col("kinds")
    backoff = F.when(
        ~is_seen,
        _log_probability(
            parent.seen, remaining_total, remaining_distinct, parent.after_escape
        ),
    )
    return joined.select(*ngrams.columns, *stats, backoff.alias("after_escape"))


@tidy
def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, broadcast_keys: int = 500_000
) -> DataFrame:
    """Score every document with models trained on the rows where ``held_out`` is false.

    Each text is scored in full, as its ASCII-lowercased words followed by an end-of-text marker.

    - ``score`` is the log10 probability under PPM with contexts of up to ``order`` bytes and single spaces
      between words. ``bits_per_byte`` is the equivalent code length per byte.
    - ``base_score`` is the log10 probability under a word unigram model with add-one smoothing.
      ``n_tokens`` counts the words and end marker, ``n_known`` counts those seen in training, and
      ``train_tokens`` is the total number of training tokens.

    ``broadcast_keys`` limits the keys broadcast per model and does not affect results. Null or empty text
    is scored as just the end marker, and a null ``held_out`` is treated as true. Duplicate rows each count
    in training and scoring. Without training data, all bytes are equally likely. Empty input returns no rows.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    corpus = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    train_count = F.col("seen")
    ngram_extractor = partial(_extract_ngrams, order=order)

    trie = _add_context_stats(
        materialize(_count_key_occurrences(corpus, ngram_extractor, "long")), order
    )
    score = _log_probability(
        train_count, F.col("total"), F.col("kinds"), F.col("after_escape")
    )
    ngrams = materialize(
        trie.select("key", "uses", score.alias("score"), F.lit(1).alias("n_bytes"))
    )

    counts = snapshot(
        _count_key_occurrences(corpus, _tokenize, "binary"),
        total=F.sum(train_count),
        kinds=F.count_if(train_count > 0),
    )
    train_tokens = counts.metrics["total"] or 0
    words = counts.df.select(
        "key",
        "uses",
        F.lit(1).alias("n_tokens"),
        (train_count > 0).cast("int").alias("n_known"),
        F.log10((train_count + 1) / (train_tokens + counts.metrics["kinds"] + 1)).alias(
            "base_score"
        ),
    )
    sums = sum_lookups(
        corpus,
        [Lookup(ngram_extractor, ngrams), Lookup(_tokenize, words)],
        ["doc_id", "held_out"],
        broadcast_keys,
    )
    return sums.select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * F.log2(F.lit(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
