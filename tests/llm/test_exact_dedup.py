"""Tests for chunk recipes, and for exact deduplication against a direct text comparison in SQL."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries, queries_sql
from linkloom.llm.exact_dedup import (
    build_chunk_recipes,
    split_into_chunks,
    distinct_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_collision_free_id_bytes,
)
from linkloom.operators.skew import BROADCAST_ROWS
from linkloom.runtime.session import sql_settings
from tests.helpers import arrow_table, assert_matches_sql, assert_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    prose,
    make_ragged_texts,
)

LONG_TEXT = prose(7, 3000)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.replace(" ", " \t\n"),
            LONG_TEXT + " ",
            LONG_TEXT[:-1] + "?",
            LONG_TEXT.upper(),
            " ",
            "a b",
            "a b",
        ]
    ),
    *((100 + n, "one text of many rows") for n in range(60)),
]


def reference_exact_duplicates(corpus):
    return (
        corpus.cursor()
        .register("documents_of_test", arrow_table(ROWS, DOCUMENT_SCHEMA))
        .sql(
            queries_sql.EXACT_COPIES.replace("FROM documents", "FROM documents_of_test")
        )
    )


def test_insertion_changes_only_adjacent_chunks():
    chunks, text_offsets = split_into_chunks(
        make_ragged_texts(LONG_TEXT, "", "Something new. " + LONG_TEXT, "a" * 5000), 128
    )
    raw_chunks = [chunk.tobytes() for chunk in chunks]
    original, empty, modified, repetitive = (
        raw_chunks[start:end] for start, end in zip(text_offsets, text_offsets[1:])
    )
    assert b"".join(original) == LONG_TEXT.encode() and not empty
    assert len(original) > 50 and len(set(modified) - set(original)) <= 2
    assert max(map(len, repetitive)) == 8 * 128


def test_recipes_and_distinct_chunks_reconstruct_texts(spark):
    texts = [
        " ".join(text.split()) for text in (LONG_TEXT, prose(8) + " " + LONG_TEXT, "")
    ]
    docs_df = make_df_with_conflicting_columns(spark, enumerate(texts))
    chunks_by_id = dict(distinct_chunks(docs_df, 256).collect())
    recipes = build_chunk_recipes(docs_df, 256).collect()
    reconstructed = {
        row.row_key.id: b"".join(map(chunks_by_id.get, row.recipe)).decode()
        for row in recipes
    }
    assert reconstructed == dict(enumerate(texts))
    assert sum(map(len, chunks_by_id.values())) < 1.2 * len(LONG_TEXT.encode())


@pytest.mark.parametrize(("chunk_bytes", "id_bytes"), [(1024, 12), (64, 1)])
def test_duplicates_match_reference_despite_id_collisions(
    spark, corpus, as_if_large, chunk_bytes, id_bytes
):
    actual_df = find_exact_duplicates(
        make_df_with_conflicting_columns(spark, ROWS), chunk_bytes, id_bytes
    )
    assert_rows(actual_df, reference_exact_duplicates(corpus).fetchall())


def test_id_length_increases_on_collision(spark):
    assert (
        find_collision_free_id_bytes(
            make_df_with_conflicting_columns(spark, [(n, str(n)) for n in range(300)]),
            id_bytes=1,
        )
        == 5
    )


def test_unique_texts_are_not_shuffled(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [(n, f"text {n}") for n in range(600)]
        + [(600 + n, f"text  {n}") for n in range(5)],
    )
    with patch(
        "linkloom.llm.exact_dedup.distinct_chunks", wraps=distinct_chunks
    ) as distinct_chunks_spy:
        assert find_exact_duplicates(docs_df).filter("NOT kept").count() == 5
    shuffled_ids = {
        row.doc_id
        for call in distinct_chunks_spy.call_args_list
        for row in call.args[0].collect()
    }
    assert shuffled_ids >= {*range(5), *range(600, 605)} and len(shuffled_ids) < 30


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_full_row_per_duplicate_group(
    spark, corpus, as_if_large, broadcast_rows
):
    docs_df = make_df_with_conflicting_columns(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "), 256)
    expected = (
        reference_exact_duplicates(corpus).filter("kept").select("doc_id, text_sha256")
    )
    assert_rows(deduplicated_df.select("doc_id", digest), expected.fetchall())


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_df_with_conflicting_columns(spark, [])).isEmpty()
        and drop_exact_duplicates(make_df_with_conflicting_columns(spark, [])).isEmpty()
    )


def test_sample_corpus_matches_sql(spark, data_dir, corpus):
    assert assert_matches_sql(
        queries.exact_copies(spark, data_dir), corpus, queries_sql.EXACT_COPIES
    )
