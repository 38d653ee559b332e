"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer to produce a logit, and the mean logit over all chunks gives the text's probability. Pooling
per chunk lets the network detect missing features, as in repetitive text, and averaging prevents a single
outlier passage from dominating the score of a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from linkloom.llm.batches import Columns, filter_texts, map_texts
from linkloom.llm.descent import Weights, optimize_adam, sigmoid
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, row_sums
from linkloom.llm.tables import sample_labelled_documents

STRIDE, WIDTH = 128, 6
# Chunks overlap by WIDTH - 1 bytes so that every convolution window is fully contained in a chunk.
CHUNK_BYTES = STRIDE + WIDTH - 1
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
# Pads texts shorter than a chunk; this byte never occurs in UTF-8.
_PAD_BYTE = 0xFF
_CHUNKS_IN_CACHE = 64
_BATCH_EXAMPLES, _BATCH_CHUNKS = 48, 2


def split_into_chunks(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per chunk and per-text chunk offsets. The last chunk aligns with the end of its text."""
    last_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // STRIDE) + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = texts.offsets[text_idx] + np.minimum(
        STRIDE * concat_ranges(np.zeros_like(counts), counts), last_starts[text_idx]
    )
    chunks = sliding_window_view(
        np.append(texts.values, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
    )[starts]
    short_idx = np.flatnonzero(texts.lengths[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < texts.lengths[text_idx[short_idx], None],
        chunks[short_idx],
        _PAD_BYTE,
    )
    return chunks, lengths_to_offsets(counts)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the network to predict 0.9 for every text, reflecting the prior that most text is good."""

    def sample_normal(n_rows: int, n_cols: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

    return {
        "embedding": sample_normal(256, _EMBEDDING, 0.5),
        "filters": sample_normal(
            _FILTERS, WIDTH * _EMBEDDING, (WIDTH * _EMBEDDING) ** -0.5
        ),
        "filter_bias": np.full((_FILTERS, 1), -1, np.float32),
        "hidden": sample_normal(_HIDDEN, _FILTERS, _FILTERS**-0.5),
        "hidden_bias": sample_normal(_HIDDEN, 1, 0),
        "output": sample_normal(1, _HIDDEN, 0),
        "output_bias": np.full((1, 1), np.log(9), np.float32),
    }


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return convolution activations with shape ``(position, filter, chunk)``.

    With chunks on the last axis, each window is a contiguous block of rows and needs no copy.
    """
    embedded = (
        weights["embedding"]
        .take(chunks.T, axis=0)
        .transpose(0, 2, 1)
        .reshape(-1, len(chunks))
    )
    windows = sliding_window_view(embedded, WIDTH * _EMBEDDING, axis=0)[::_EMBEDDING]
    return weights["filters"] @ windows.transpose(0, 2, 1)


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logit for each chunk."""
    hidden = np.maximum(
        weights["hidden"] @ (pooled + weights["filter_bias"]) + weights["hidden_bias"],
        0,
    )
    return hidden, (weights["output"] @ hidden + weights["output_bias"])[0]


def chunk_logits(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Compute the logit for each chunk."""
    blocks = (
        chunks[start : start + _CHUNKS_IN_CACHE]
        for start in range(0, len(chunks), _CHUNKS_IN_CACHE)
    )
    return _forward_head(
        weights, np.hstack([_convolve(weights, block).max(axis=0) for block in blocks])
    )[1]


def loss_gradient(weights: Weights, chunks: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the summed log loss. Every example must have the same number of chunks."""
    activations = _convolve(weights, chunks)
    n_chunks = len(chunks) // len(labels)
    pooled = activations.max(axis=0)
    hidden, logits = _forward_head(weights, pooled)
    d_logits = (
        np.repeat(
            sigmoid(logits.reshape(-1, n_chunks).mean(axis=1)) - labels, n_chunks
        )[None]
        / n_chunks
    )
    d_hidden = (weights["output"].T @ d_logits) * (hidden > 0)
    d_pooled = weights["hidden"].T @ d_hidden
    # Max pooling routes the gradient to the argmax window only. Accumulate by filter, window position and byte value.
    max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
        np.arange(len(chunks)), (activations == pooled).argmax(axis=0)
    ]
    bin_idx = (
        256 * np.arange(_FILTERS * WIDTH).reshape(_FILTERS, 1, WIDTH) + max_windows
    )
    d_bytes = np.bincount(
        bin_idx.ravel(), np.repeat(d_pooled, WIDTH), _FILTERS * WIDTH * 256
    ).reshape(-1, 256)
    return {
        "embedding": d_bytes.T @ weights["filters"].reshape(-1, _EMBEDDING),
        "filters": (d_bytes @ weights["embedding"]).reshape(_FILTERS, -1),
        "filter_bias": d_pooled.sum(axis=1, keepdims=True),
        "hidden": d_hidden @ (pooled + weights["filter_bias"]).T,
        "hidden_bias": d_hidden.sum(axis=1, keepdims=True),
        "output": d_logits @ hidden.T,
        "output_bias": d_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityNetwork:
    """A trained quality classifier."""

    weights: Weights

    def score(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        chunks, text_offsets = split_into_chunks(texts)
        return sigmoid(
            row_sums(chunk_logits(self.weights, chunks), text_offsets, np.float64)
            / np.diff(text_offsets)
        )


def _train(examples: RaggedArray, labels: np.ndarray, steps: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    chunks = examples.values.reshape(-1, CHUNK_BYTES)
    offsets = examples.offsets // CHUNK_BYTES

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch = rng.integers(len(labels), size=_BATCH_EXAMPLES)
        example_idx = np.repeat(batch, _BATCH_CHUNKS)
        return loss_gradient(
            weights,
            chunks[rng.integers(offsets[example_idx], offsets[example_idx + 1])],
            labels[batch],
        )

    return optimize_adam(
        init_weights(rng),
        compute_batch_gradient,
        steps if len(labels) else 0,
        rate=0.01,
    )


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    chunks_per_example: int = 16,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityNetwork:
    """Train on at most ``max_examples`` labelled documents. ``labels`` is ``(doc_id, label)``, with 1 for good.

    Up to ``chunks_per_example`` evenly spaced chunks are sampled from each document, which caps the sample
    at 21 MB by default. Rows with nulls or conflicting labels are dropped, and examples are deduplicated by
    id. Without examples, the network stays untrained and accepts every text.
    """

    def sample_chunks(texts: RaggedArray) -> Columns:
        chunks, text_offsets = split_into_chunks(texts)
        counts = np.minimum(np.diff(text_offsets), chunks_per_example)
        sample_indices = (
            np.linspace(*span, dtype=int)
            for span in zip(text_offsets, text_offsets[1:] - 1, counts)
        )
        return [[chunks[indices].tobytes() for indices in sample_indices]]

    sample = map_texts(
        sample_labelled_documents(docs, labels, max_examples),
        sample_chunks,
        "chunks binary",
        ["doc_id", "label"],
    )
    table = sample.toArrow().sort_by("doc_id")
    examples = RaggedArray.of_bytes(table["chunks"].combine_chunks())
    return QualityNetwork(_train(examples, table["label"].to_numpy(), steps, seed))


def score_quality(
    docs: DataFrame,
    network: QualityNetwork,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and a quality ``score`` from 0 to 1, computed over all chunks of each text.

    Scores depend only on the text, so duplicate rows get the same score. Null or empty text is scored as one
    chunk of padding. Empty input returns no rows.
    """
    return map_texts(
        docs, lambda texts: [network.score(texts)], "score double", passthrough_cols
    )


def drop_low_quality(
    docs: DataFrame, network: QualityNetwork, threshold: float = 0.7
) -> DataFrame:
    """Keep rows with a quality score of at least ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: network.score(texts) >= threshold)
