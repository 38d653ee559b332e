"""Toxicity scoring that is robust to obfuscated spelling.

Texts are deobfuscated first (see :mod:`linkloom.llm.deobfuscation`). Words that are significantly more frequent
in documents labelled toxic form a lexicon, and a logistic model over that lexicon scores the deobfuscated text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, count_keys, filter_texts, map_texts
from linkloom.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    mask_non_letters,
    to_strings,
)
from linkloom.llm.descent import Weights, optimize_adam, sigmoid
from linkloom.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    row_sums,
    mark_run_starts,
)
from linkloom.llm.shingles import build_shingle_sets
from linkloom.llm.tables import sample_labelled_documents
from linkloom.llm.words import split_words
from linkloom.operators.ordering import first_per_group
from linkloom.runtime.scratch import Snapshot, cleaned_up, snapshot

# Minimum lift (toxic vs. clean document frequency) and log-likelihood ratio for a lexicon word.
_LEAST_LIFT, _LEAST_EVIDENCE = 4, 6
_REGULARIZATION = 0.1


def _normalize_texts(texts: RaggedArray, char_model: CharacterModel) -> pa.Array:
    return to_strings(mask_non_letters(char_model.restore(texts)))


def _match_lexicon(plain: RaggedArray, lexicon: pa.Array) -> RaggedArray:
    """Return the lexicon indices of the words in each text, capped at two occurrences per word."""
    words, text_offsets = split_words(plain)
    word_ids = pc.index_in(words.to_binary(), lexicon).fill_null(-1).to_numpy()
    positions = np.flatnonzero(word_ids >= 0)
    hits = np.sort(
        (np.searchsorted(text_offsets, positions, "right") - 1) << 32
        | word_ids[positions]
    )
    hits = np.append(hits[:2], hits[2:][hits[2:] != hits[:-2]])
    return RaggedArray(
        hits & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(hits >> 32, minlength=len(plain))),
    )


def _count_document_frequencies(rows: pa.RecordBatch, plain: RaggedArray) -> Columns:
    """Return each word with its document frequency, overall and among toxic documents."""
    words, text_offsets = split_words(plain)
    encoded = words.to_binary().dictionary_encode()
    codes = RaggedArray(encoded.indices.to_numpy(), text_offsets)
    occurrences = np.sort(codes.owners << 32 | codes.values)
    text_indices, word_ids = np.divmod(
        occurrences[mark_run_starts(occurrences)], 1 << 32
    )
    toxic_counts = np.bincount(
        word_ids, rows["label"].to_numpy(zero_copy_only=False)[text_indices]
    )
    return encoded.dictionary, np.bincount(word_ids), toxic_counts.astype(np.int64)


def _deduplicate_examples(sample: DataFrame, char_model: CharacterModel) -> Snapshot:
    """Normalize the sample and drop near-duplicates, which would otherwise make all their words look significant."""

    def normalize_and_sketch(texts: RaggedArray) -> Columns:
        sketches = np.array(
            [
                row[[0, -1]] if len(row) else (0, 0)
                for row in build_shingle_sets(texts, 5)
            ],
            np.uint64,
        )
        return _normalize_texts(texts, char_model), *sketches.view(np.int64).T

    examples = map_texts(
        sample,
        normalize_and_sketch,
        "text string, lowest long, highest long",
        ["doc_id", "label"],
    )
    for sketch_column in ("lowest", "highest"):
        examples = first_per_group(examples, ["label", sketch_column], ["doc_id"])
    return snapshot(examples, toxic=F.count_if("label"))


def _select_lexicon(examples: Snapshot, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return the words most strongly associated with toxicity and their log-likelihood ratios."""
    prior = (examples.metrics["toxic"] + 0.5) / (examples.rows + 1)
    counts = count_keys(
        examples.df,
        _count_document_frequencies,
        "word binary, documents long, toxic long",
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("documents") - F.col("toxic")
    llr = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (class_prior * F.col("documents")))
        for count, class_prior in ((n_toxic, prior), (n_clean, 1 - prior))
    )
    significant = counts.filter(
        (n_toxic / prior >= _LEAST_LIFT * n_clean / (1 - prior))
        & (llr >= _LEAST_EVIDENCE)
    )
    top_words = (
        significant.withColumn("evidence", llr)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_words)
        .toArrow()
    )
    return (
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["evidence"].to_numpy(),
    )


def _fit_weights(hits: RaggedArray, labels: np.ndarray, llr: np.ndarray) -> Weights:
    """Fit a logistic regression whose word weights are stored in log space to keep them positive.

    Each weight is regularized towards a prior derived from its word's log-likelihood ratio rather than towards
    zero, so a word still contributes on its own even if it always co-occurred with others in training.
    """
    text_indices = hits.owners
    n_words = len(llr)
    prior_weights = 2 * np.log(llr / 4)

    def gradient(weights: Weights) -> Weights:
        word_weights = np.exp(weights["log_words"])
        errors = (
            sigmoid(
                row_sums(word_weights[hits.values], hits.offsets, np.float64)
                + weights["bias"]
            )
            - labels
        )
        return {
            "log_words": word_weights
            * (
                np.bincount(hits.values, errors[text_indices], n_words)
                + _REGULARIZATION * (word_weights - prior_weights)
            ),
            "bias": errors.sum(keepdims=True),
        }

    return optimize_adam(
        {"log_words": np.full(n_words, -1.0), "bias": np.full(1, -3.0)},
        gradient,
        steps=600,
        rate=0.1,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating texts, and the ``weights`` of the ``lexicon`` words for scoring them."""

    characters: CharacterModel
    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: RaggedArray) -> Columns:
        """Return each text's toxicity probability and the lexicon words it contains."""
        hits = _match_lexicon(
            RaggedArray.of_bytes(_normalize_texts(texts, self.characters)), self.lexicon
        )
        scores = sigmoid(
            row_sums(self.weights[hits.values], hits.offsets, np.float64) + self.bias
        )
        return scores, pa.LargeListArray.from_arrays(
            hits.offsets, self.lexicon.take(hits.values)
        )


@cleaned_up()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on at most ``max_examples`` labelled documents.

    ``labels`` is ``(doc_id, label)`` with 1 for toxic. Rows with nulls or conflicting labels are ignored, and
    duplicate ids count once. Without toxic examples the lexicon is empty and every score is low.
    """
    char_model = fit_character_model(docs)
    examples = _deduplicate_examples(
        sample_labelled_documents(docs, labels, max_examples), char_model
    )
    lexicon, llr = _select_lexicon(examples, max_words)

    def find_hits(plain: RaggedArray) -> Columns:
        return [_match_lexicon(plain, lexicon).to_list()]

    hits_df = map_texts(examples.df, find_hits, "hits array<int>", ["doc_id", "label"])
    table = hits_df.toArrow().sort_by("doc_id")
    weights = _fit_weights(
        RaggedArray.of_rows(table["hits"].to_numpy(), np.int64),
        table["label"].to_numpy(),
        llr,
    )
    return ToxicityModel(
        char_model, lexicon, np.exp(weights["log_words"]), float(weights["bias"][0])
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns``, a document-level ``score`` from 0 to 1, and the deobfuscated ``toxic_words``.

    Scores depend only on the text, so duplicate rows get the same score. A null or empty text gets the lowest
    score, and empty input produces empty output.
    """
    return map_texts(
        docs,
        model.score,
        "score double, toxic_words array<string>",
        passthrough_columns,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: model.score(texts)[0] < threshold)
