"""Tests for PPM scores against a reference trie evaluated byte by byte."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries, queries_sql
from linkloom.llm.ppm import score_documents
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    prose,
    words_of,
)


def count_ngrams(text, order):
    data = b"\n" * order + " ".join(words_of(text, lower=True)).encode() + b"\n"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for (context, byte), count in count_ngrams(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][byte] += count
    return trie


def byte_probability(trie, context, byte):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            symbol: count
            for symbol, count in trie[context[backoff:]].items()
            if symbol not in excluded
        }
        if byte in counts:
            return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
        if counts:
            escape_prob, excluded = (
                escape_prob * len(counts) / (2 * sum(counts.values())),
                excluded | counts.keys(),
            )
    return escape_prob / (256 - len(excluded))


def reference_scores(rows, is_held_out, order):
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    trie = build_trie(train_texts, order)
    word_counts = Counter(
        word for text in train_texts for word in [*words_of(text, True), ""]
    )
    total = word_counts.total()
    for doc_id, text in rows:
        tokens, ngrams = [*words_of(text, True), ""], count_ngrams(text, order)
        unigram_score = math.fsum(
            math.log10((word_counts[token] + 1) / (total + len(word_counts) + 1))
            for token in tokens
        )
        score = math.fsum(
            count * math.log10(byte_probability(trie, *ngram))
            for ngram, count in ngrams.items()
        )
        n_known = sum(token in word_counts for token in tokens)
        bits_per_byte = -score * math.log2(10) / ngrams.total()
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), n_known, total, unigram_score, score, bits_per_byte


@pytest.mark.parametrize("context", [b"the", b"\n\n\n", b"zzt", b"zzz"])
def test_probabilities_sum_to_one_with_exclusion(context):
    trie = build_trie([prose(1), prose(2)], 3)
    assert sum(
        byte_probability(trie, context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 10**6), (4, 300), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    rows = [(n, prose(n + 10)) for n in range(12)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (14, "Quite unheard-of: xyzzy thé"),
        (17, " THE\t\tof "),
    ]
    scores_df = score_documents(
        make_df_with_conflicting_columns(spark, rows),
        F.pmod("doc_id", F.lit(3)) == 2,
        order,
        broadcast_keys,
    )
    assert_rows(
        scores_df,
        reference_scores(rows, lambda doc_id: doc_id is None or doc_id % 3 == 2, order),
    )


def test_byte_distribution_is_uniform_without_training_data(spark):
    scores_df = score_documents(
        make_df_with_conflicting_columns(spark, [(1, "ab")]), F.lit(True), order=1
    )
    assert_rows(scores_df, [(1, True, 2, 0, 0, 0.0, -3 * math.log10(256), 8.0)])
    assert score_documents(
        make_df_with_conflicting_columns(spark, []), F.lit(False), order=1
    ).isEmpty()


def test_sample_corpus_matches_sql_and_has_low_held_out_bits_per_byte(
    spark, data_dir, corpus
):
    scores_df = queries.ppm_scores(spark, data_dir)
    assert assert_matches_sql(
        scores_df.drop("score", "bits_per_byte"),
        corpus,
        queries_sql.WORD_FREQUENCY_SCORES,
    )
    assert scores_df.filter("held_out").select(F.median("bits_per_byte")).first()[0] < 3
