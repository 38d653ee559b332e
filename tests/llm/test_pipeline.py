"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest

import corpus_pipeline
from linkloom.llm import queries
from linkloom.sinks.tables import VersionedTable
from tests.helpers import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    words_of,
)
from tests.llm.test_jaccard import reference_similarity_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, data_dir, corpus, output
):
    pieces_df = corpus_pipeline.run(spark, data_dir, output)
    documents = corpus.table("documents").fetchall()
    stage_outputs = [
        collect_rows(VersionedTable(spark, f"{output}/{name}").read())
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, high_quality, exact_deduped, near_deduped = stage_outputs

    toxic_ids, high_quality_ids = (
        {
            row.doc_id
            for row in score_query(spark, data_dir).filter("predicted = 1").collect()
        }
        for score_query in (queries.toxicity_scores, queries.quality_scores)
    )
    assert_rows(non_toxic, [row for row in documents if row[0] not in toxic_ids])
    assert_rows(high_quality, [row for row in non_toxic if row[0] in high_quality_ids])
    assert_rows(
        exact_deduped,
        {
            tuple(words_of(f"^{row[1] or ''}$")): row
            for row in sorted(high_quality, reverse=True)
        }.values(),
    )
    _, expected_ids = reference_similarity_join(
        [row[:2] for row in exact_deduped], 5, Fraction(4, 5)
    )
    assert_rows(near_deduped, [row for row in exact_deduped if row[:1] in expected_ids])
    assert_rows(pieces_df.filter("start = 0").select("doc_id"), expected_ids)
    assert (
        len(documents)
        > len(non_toxic)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(documents) / 2
    )

    with patch.object(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    ):
        assert_rows(corpus_pipeline.run(spark, data_dir, output), pieces_df)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, data_dir, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    result_df = stage(
        spark, make_df_with_conflicting_columns(spark, rows, SCHEMA), data_dir
    )
    if stage is corpus_pipeline.pack:
        assert_rows(
            result_df.filter("start = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert Counter(collect_rows(result_df)) <= Counter(rows)
    assert stage(
        spark, make_df_with_conflicting_columns(spark, [], SCHEMA), data_dir
    ).isEmpty()
