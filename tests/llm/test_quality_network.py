"""Tests for the byte-level quality network: chunking, forward pass, gradients and training."""

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.quality_network import (
    CHUNK_BYTES,
    WIDTH,
    chunk_logits,
    split_into_chunks,
    drop_low_quality,
    fit_quality_network,
    init_weights,
    loss_gradient,
    score_quality,
)
from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    make_low_quality_text,
    make_labels_df,
    prose,
    make_ragged_texts,
)


def random_weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in init_weights(rng).items()
    }


@pytest.mark.parametrize(
    "length", [0, 1, WIDTH, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000]
)
def test_chunks_cover_all_windows_without_crossing_text_boundaries(length):
    text = "".join(np.random.default_rng(length).choice(list("abcdefghij"), length))
    chunks, text_offsets = split_into_chunks(
        make_ragged_texts("#" * 50, text, "#" * 500)
    )
    text_chunks = [
        chunk.tobytes() for chunk in chunks[text_offsets[1] : text_offsets[2]]
    ]
    assert text_chunks and not any(b"#" in chunk for chunk in text_chunks)
    assert all(
        any(text[i : i + WIDTH].encode() in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_logits_match_reference_convolution():
    weights, (chunks, _) = random_weights(), split_into_chunks(
        make_ragged_texts(prose(1, 60))
    )
    for chunk, logit in zip(chunks, chunk_logits(weights, chunks)):
        windows = [
            weights["embedding"][chunk[i : i + WIDTH]].ravel()
            for i in range(CHUNK_BYTES - WIDTH + 1)
        ]
        pooled = (
            np.max([weights["filters"] @ window for window in windows], axis=0)
            + weights["filter_bias"][:, 0]
        )
        hidden = np.maximum(
            weights["hidden"] @ pooled + weights["hidden_bias"][:, 0], 0
        )
        assert logit == pytest.approx(
            (weights["output"] @ hidden + weights["output_bias"]).item()
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights()
    labels = np.array([1, 0])
    chunks = rng.integers(0, 256, (4, CHUNK_BYTES), np.uint8)

    def compute_loss(weight_overrides):
        logits = (
            chunk_logits(weights | weight_overrides, chunks).reshape(2, 2).mean(axis=1)
        )
        return (np.logaddexp(0, logits) - labels * logits).sum()

    for name, gradient in loss_gradient(weights, chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_classifies_unseen_documents_using_full_text(spark):
    rows = [
        (n, make_low_quality_text(n // 4) if n % 4 == 0 else prose(n))
        for n in range(500)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (9001, 0),
        (9004, 1),
        (9006, 1),
    ]
    network = fit_quality_network(
        make_df_with_conflicting_columns(spark, rows + EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, labels),
        max_examples=350,
    )

    low_quality_suffix_row = (500, prose(500) + " " + make_low_quality_text(0) * 50)
    filtered_df = drop_low_quality(
        make_df_with_conflicting_columns(spark, [*rows[400:], low_quality_suffix_row]),
        network,
    )
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(n, "extra") for n in range(400, 500) if n % 4],
    )
    edge_case_scores = score_quality(
        make_df_with_conflicting_columns(spark, EDGE_CASE_DOCUMENTS), network
    ).collect()
    assert len(edge_case_scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in edge_case_scores
    )
    assert (
        dict(edge_case_scores)[9001]
        == pytest.approx(dict(edge_case_scores)[9002], abs=1e-5)
        and dict(edge_case_scores)[9006] > 0.9
    )


def test_untrained_network_accepts_all_texts(spark):
    untrained = fit_quality_network(
        make_df_with_conflicting_columns(spark, []), make_labels_df(spark, [])
    )
    assert score_quality(
        make_df_with_conflicting_columns(spark, []), untrained
    ).isEmpty()
    assert untrained.score(make_ragged_texts(prose(1), None)) == pytest.approx(
        [0.9, 0.9]
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, corpus):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert len(scores) == len(corpus.table("documents"))
    labeled_scores = scores[scores.held_out].merge(corpus.table("labels").df())
    assert (labeled_scores.predicted == labeled_scores.quality).mean() >= 0.97
