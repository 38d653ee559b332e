"""Tests for quality metrics against a Python reference and for the thresholds' false rejection bound."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries, queries_sql
from linkloom.llm.quality_rules import (
    binomial_cdf,
    certify_scales,
    screen_documents,
    clopper_pearson_upper_bound,
)
from tests.helpers import assert_matches_sql, assert_rows, frame
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    make_low_quality_text,
    make_labels_df,
    prose,
    words_of,
)

STRATIFIED_SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    passage = "a b c d e f g h"
    text_at_threshold = f"{passage} i " * 2 + prose(4, 42)
    texts = [
        "x\nx\n \n \nx \nx",
        f"{passage} i {passage} i <#>",
        "w " * 9,
        passage,
        passage,
        text_at_threshold,
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    ]
    results_df = screen_documents(
        make_df_with_conflicting_columns(spark, rows, STRATIFIED_SCHEMA),
        make_labels_df(spark, [(1, None), (None, 0)]),
    ).verdicts
    expected_counts = [(doc_id, *base_counts(text)) for doc_id, text, _ in rows]
    assert_rows(
        results_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected_counts],
    )


def test_empty_input_returns_no_results_or_thresholds(spark):
    screening = screen_documents(
        make_df_with_conflicting_columns(spark, [], STRATIFIED_SCHEMA),
        make_labels_df(spark, []),
    )
    assert screening.verdicts.isEmpty() and screening.thresholds.isEmpty()


@pytest.mark.parametrize(("hits", "trials"), [(0, 10), (3, 50), (40, 200), (199, 200)])
def test_binomial_tail_at_upper_bound_equals_significance_level(hits, trials):
    rate = clopper_pearson_upper_bound(hits, trials, 0.01)
    exact_cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert (
        exact_cdf == pytest.approx(0.01, rel=1e-4) == binomial_cdf(hits, trials, rate)
    )


def test_only_strata_with_enough_labels_get_thresholds(spark, as_if_large):
    languages = ["en", None] * 480 + ["rare"] * 40
    rows = [
        (n, make_low_quality_text(n // 5) if n % 5 == 0 else prose(n), lang)
        for n, lang in enumerate(languages)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(1000) if n % 3]
    screening = screen_documents(
        make_df_with_conflicting_columns(spark, rows, STRATIFIED_SCHEMA),
        make_labels_df(spark, labels + labels[:9] + [(1, 0)]),
    )
    kept_by_id = dict(screening.verdicts.select("doc_id", "kept").collect())
    assert all(kept_by_id[n] == (n % 5 > 0) for n in range(960))
    assert all(kept_by_id[n] != base_counts(text)[-1] for n, text, _ in rows[960:])
    certified_strata_df = screening.thresholds.where(
        "scale is not null and risk_bound <= 0.05"
    ).select("stratum")
    assert_rows(certified_strata_df, [("{}",), ('{"lang":"en"}',)])


def test_risk_bound_holds_for_all_strata_when_classes_overlap(spark):
    # Severities of good documents are uniform on [0, 2], so the true false rejection rate at each scale is known.
    rng = random.Random(0)
    rows = [
        (str(stratum), True, rng.uniform(0, 2))
        for stratum in range(60)
        for _ in range(300)
    ]
    rows += [
        (str(stratum), False, rng.uniform(1, 2))
        for stratum in range(60)
        for _ in range(600)
    ]
    scales_df = certify_scales(
        frame(spark, rows, "stratum string, label boolean, severity double"), 0.25, 0.95
    )
    risks = [
        row.risk
        for row in scales_df.select((1 - F.col("scale") / 2).alias("risk")).collect()
    ]
    assert max(risks) <= 0.25 and sum(risks) / len(risks) > 0.08


def test_sample_corpus_counts_match_sql_and_high_quality_documents_are_retained(
    spark, data_dir, corpus
):
    results_df = queries.quality_verdicts(spark, data_dir)
    assert assert_matches_sql(
        results_df.select(BASE_COLUMNS), corpus, queries_sql.TEXT_COUNTS
    )
    labeled_results = (
        results_df.where("not base_failed")
        .toPandas()
        .merge(corpus.table("labels").df())
    )
    assert labeled_results[labeled_results.quality == 1].kept.mean() >= 0.95
