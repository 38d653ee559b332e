"""Tests for the vectorized text helpers against plain Python equivalents."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.batches import count_buckets
from linkloom.llm.words import hash_words, lower_ascii, split_words, collapse_whitespace
from linkloom.runtime.session import sql_settings
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    make_ragged_texts,
    words_of,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ@[ \t\n\r\x0b\x0c\x08\x0e\x00É🙂", max_size=30),
    min_size=1,
    max_size=6,
)


def decode_rows(rows):
    return [row.tobytes().decode() for row in rows]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_and_whitespace_collapsing_respect_text_boundaries(texts):
    words, text_offsets = split_words(lower_ascii(make_ragged_texts(*texts)))
    assert [
        decode_rows(words)[start:end]
        for start, end in zip(text_offsets, text_offsets[1:])
    ] == [words_of(text, True) for text in texts]
    assert decode_rows(collapse_whitespace(make_ragged_texts(*texts))) == [
        re.sub("[ \t-\r]+", " ", text or "") for text in texts
    ]


@given(st.lists(st.text("a\x00", min_size=1, max_size=26), min_size=1, max_size=40))
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = hash_words(make_ragged_texts(*words)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("partitions", [1, 12], ids=["one level", "two levels"])
def test_bucket_counts_are_summed_across_tasks(spark, partitions):
    def get_bucket_indices(texts):
        return 100 * texts.values.astype(int)

    with sql_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        bucket_counts = count_buckets(
            make_df_with_conflicting_columns(spark, EDGE_CASE_DOCUMENTS),
            get_bucket_indices,
            25_600,
        )
    expected = np.bincount(
        get_bucket_indices(
            make_ragged_texts(*(text for _, text in EDGE_CASE_DOCUMENTS))
        ),
        minlength=25_600,
    )
    assert bucket_counts.tolist() == expected.tolist()
