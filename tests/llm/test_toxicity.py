"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linkloom.llm import deobfuscation, queries
from linkloom.llm.deobfuscation import deobfuscate_texts, to_strings
from linkloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    make_labels_df,
    prose,
    make_ragged_texts,
)

INSULTS = ["idiot", "stupid", "worthless", "loser"]


def make_text_with_words(seed, words, length=120):
    rng = random.Random(seed)
    parts = prose(seed, length).split(" ")
    for word in words:
        parts.insert(rng.randrange(len(parts)), word)
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            make_text_with_words(
                n, random.Random(n).sample(INSULTS, 2) if n % 5 == 0 else []
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (9001, 1),
        (9004, 0),
    ]
    return fit_toxicity(
        make_df_with_conflicting_columns(spark, rows + EDGE_CASE_DOCUMENTS[:-1]),
        make_labels_df(spark, labels),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$tup!d", "stupid"),
        ("W0RTH1E55", "worthless"),
        ("i d i o t", "idiot"),
        ("l.o.s.e.r", "loser"),
        ("1 - d - 1 - 0 - t", "idiot"),
        ("stuuuuupiiiid", "stupid"),
        ("worthlessssss", "worthless"),
        ("stu-pid", "stupid"),
        ("stu - pid", "stupid"),
        ("stu..pid", "stupid"),
        ("id  iot", "idiot"),
        ("l    o    s    e    r", "loser"),
        ("w0rth -*- l3ss", "worthless"),
        pytest.param(
            "stu" + "." * 2_000 + "pid", "stupid", id="a gap wider than a window"
        ),
        ("idiot  and...loser - stupid", "idiot  and...loser - stupid"),
        ("l0000s3r", "loser"),
        ("worthless, 2025 | bake", "worthless, 2025 | bake"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    restored = to_strings(
        model.characters.restore(make_ragged_texts(f"The {written} of it"))
    )
    assert restored.to_pylist() == [f"the {meant} of it"]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_minimum_cost_path(seed):
    rng = np.random.default_rng(seed)
    surprisal = rng.integers(0, 900, 32**4)
    emissions = rng.integers(0, 3, (12, 4))
    costs = np.where(
        (rng.random((12, 4)) < 0.7) | (np.arange(4) == 0),
        rng.integers(0, 900, (12, 4)),
        -1,
    )
    starts = np.array([0, 6, 7])
    states = rng.integers(0, 32**3, 3)
    best_arcs = deobfuscation._viterbi_decode(
        surprisal, emissions, costs, starts, states
    )

    def compute_path_cost(rows, arcs, state):
        total = 0
        for row, arc in zip(rows, arcs):
            ngram = state * 32 + emissions[row, arc]
            total = total + costs[row, arc] + (arc < 3) * surprisal[ngram]
            state = ngram % 32**3 if arc < 3 else state
        return total

    for rows, state in zip(np.split(np.arange(12), starts[1:]), states):
        paths = itertools.product(*(np.flatnonzero(costs[row] >= 0) for row in rows))
        assert compute_path_cost(rows, best_arcs[rows], state) == min(
            compute_path_cost(rows, path, state) for path in paths
        )


def test_chunked_decoding_matches_unchunked_for_fully_obfuscated_text(model):
    leet_table = str.maketrans("ileos", "11305")
    leet_texts = (
        make_text_with_words(seed, INSULTS, 600).translate(leet_table).replace(" ", "")
        for seed in range(20)
    )
    passages = make_ragged_texts(*map(" ".join, leet_texts))
    with patch.object(deobfuscation, "_PART", 10_000):
        unchunked = to_strings(model.characters.restore(passages)).to_pylist()
    assert to_strings(model.characters.restore(passages)).to_pylist() == unchunked
    with patch.object(deobfuscation, "_MARGIN", 0):
        assert to_strings(model.characters.restore(passages)).to_pylist() != unchunked


@given(st.lists(st.text("ab1$ .-\n🙂İ", max_size=12), min_size=1, max_size=5))
@example(texts=["1.", "1"])
@settings(deadline=None)
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    unbatched = [
        to_strings(model.characters.restore(make_ragged_texts(text)))[0]
        for text in texts
    ]
    assert (
        list(to_strings(model.characters.restore(make_ragged_texts(*texts))))
        == unbatched
    )


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic_texts = [
        make_text_with_words(701, ["1d10t", "s t u p i d"]),
        prose(702, 50_000) + " l0ser and w0rthl3ss",
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, [*enumerate(toxic_texts), *EDGE_CASE_DOCUMENTS]
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    insults_by_doc = {
        row.doc_id: set(row.toxic_words) & set(INSULTS)
        for row in scored_rows
        if row.score >= 0.7
    }
    assert insults_by_doc == {0: {"idiot", "stupid"}, 1: {"loser", "worthless"}}
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert_rows(
        deobfuscate_texts(docs_df.where("doc_id in (9001, 9002)"), model.characters),
        [(9001, ""), (9002, "")],
    )


def test_untrained_model_flags_nothing_as_toxic(spark):
    untrained = fit_toxicity(
        make_df_with_conflicting_columns(spark, []), make_labels_df(spark, [])
    )
    assert score_toxicity(
        make_df_with_conflicting_columns(spark, []), untrained
    ).isEmpty()
    assert untrained.score(make_ragged_texts("idiot", None))[0].max() < 0.1


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, corpus):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == len(corpus.table("documents"))
    labeled_scores = scores[scores.held_out].merge(corpus.table("labels").df())
    assert (labeled_scores.predicted == labeled_scores.toxic).mean() >= 0.92
    assert labeled_scores[labeled_scores.toxic == 0].predicted.mean() <= 0.02
