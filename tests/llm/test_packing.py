"""Tests for sequence packing: piece assignment against a reference implementation and token ID round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.packing import assign_pieces, list_pieces, pack_documents
from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    prose,
)


def reference_packing(lengths, capacity, weight):
    n_sequences = -(-sum(lengths) // capacity)
    costs = [0.0] * n_sequences
    remaining_capacity = [capacity] * n_sequences
    assignments = []
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    while pending:
        negated_length, piece, piece_offset = pending.pop(pending.index(min(pending)))
        length = min(-negated_length, max(remaining_capacity))
        sequence = min(
            (costs[i], i) for i in range(n_sequences) if remaining_capacity[i] >= length
        )[1]
        assignments.append(
            (
                sequence,
                capacity - remaining_capacity[sequence],
                piece,
                piece_offset,
                length,
            )
        )
        costs[sequence], remaining_capacity[sequence] = (
            costs[sequence] + length + weight * length**2,
            remaining_capacity[sequence] - length,
        )
        if length < -negated_length:
            pending.append((negated_length + length, piece, piece_offset + length))
    return sorted(assignments)


@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([0, 0.25, 4]))
@settings(deadline=None)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, weight):
    assert assign_pieces(lengths, 16, weight) == reference_packing(lengths, 16, weight)


def test_quadratic_cost_breaks_ties_between_equally_full_sequences():
    # Both sequences hold 6 tokens before the last piece is assigned; two pieces of 3 cost less than one of 6.
    assert assign_pieces([6, 3, 3, 1], 8, 0)[1] == (0, 6, 3, 0, 1)
    assert assign_pieces([6, 3, 3, 1], 8, 1)[-1] == (1, 6, 3, 0, 1)


def test_packs_edge_case_tokens_exactly_once_with_high_utilization(
    spark, vocabulary, tokenizer
):
    rows = [(n, prose(n, random.Random(n).randint(1, 200))) for n in range(200)]
    rows += EDGE_CASE_DOCUMENTS + [(7, "same")] * 300
    sequences = pack_documents(
        make_df_with_conflicting_columns(spark, rows),
        vocabulary,
        70_000,
        256,
        0.01,
        pool_bytes=200_000,
    ).collect()
    token_counts = Counter()
    pools_with_duplicates = set()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in piece_tokens
            )
            offset += piece.length
            pools_with_duplicates.update(
                [sequence.sequence_id >> 32] * (piece.doc_id == 7)
            )
        assert offset == len(ids) == sequence.n_tokens <= 256
        assert sequence.cost == pytest.approx(
            sum(piece.length + 0.01 * piece.length**2 for piece in sequence.pieces)
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000]) for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len(pools_with_duplicates) > 2 and 256 * len(
        sequences
    ) - token_counts.total() < 256 * len(pools_with_duplicates)


def test_packing_is_independent_of_input_partitioning(spark, vocabulary):
    docs_df = make_df_with_conflicting_columns(
        spark, [(n, prose(n % 20, 30)) for n in range(100)]
    )
    first_df, second_df = (
        pack_documents(docs_df.repartition(n), vocabulary, 2, 128, pool_bytes=10_000)
        for n in (2, 5)
    )
    assert_rows(list_pieces(first_df), list_pieces(second_df))


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert list_pieces(
        pack_documents(make_df_with_conflicting_columns(spark, []), vocabulary, 2)
    ).isEmpty()


def test_sample_corpus_pieces_cover_all_token_ids(spark, data_dir, corpus, tokenizer):
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, data_dir).orderBy("start").collect():
        pieces_by_doc[piece.doc_id].append(piece)
        sequence_lengths[piece.sequence_id] += piece.length
    for doc_id, text in corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
            start += piece.length
        assert start == len(ids)
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.97 * 4096 * len(sequence_lengths)
