"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import jaccard_tiles, queries
from linkloom.llm.jaccard import drop_near_copies, link_near_copies
from linkloom.llm.ragged import RaggedArray
from linkloom.llm.set_skipping import (
    MATCH_WEIGHT_THRESHOLD,
    Tile,
    prefix_lengths,
    probe_posting_lists,
)
from linkloom.llm.shingles import SimilarityConfig
from linkloom.operators.skew import BROADCAST_ROWS
from linkloom.runtime.session import sql_settings
from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    prose,
    words_of,
)

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=8)
THRESHOLDS = st.sampled_from(
    [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


def meets_jaccard_threshold(left, right, threshold):
    return len(left & right) >= threshold * len(left | right)


def reference_similarity_join(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` per row and the minimum ID of each component."""
    word_lists = [words_of(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    postings = defaultdict(list)
    components = [{row} for row in range(len(rows))]
    link_counts = Counter()
    for row, shingles in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            candidate for shingle in shingles for candidate in postings[shingle]
        ).items():
            if overlap >= threshold * (
                len(shingles) + len(shingle_sets[candidate]) - overlap
            ):
                link_counts.update([row, candidate])
                for member in (merged := components[row] | components[candidate]):
                    components[member] = merged
        for shingle in shingles:
            postings[shingle].append(row)
    min_ids = [
        min(
            (rows[row][0] for row in component if rows[row][0] is not None),
            default=None,
        )
        for component in components
    ]
    joined_rows = [
        (doc_id, len(shingle_sets[row]), min_ids[row], link_counts[row])
        for row, (doc_id, _) in enumerate(rows)
    ]
    return joined_rows, [
        (min_ids[row],)
        for row, component in enumerate(components)
        if row == min(component)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus of edge cases, a large loose cluster, chained edits, a shared passage and short repetitive texts."""
    texts = [
        apply_random_edits(prose(20, 150), seed, seed % 7) for seed in range(120)
    ] + [prose(20, 150).upper()] * 30
    texts.append(prose(21, 200))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 4))
    texts += [prose(22, 70) + " " + prose(seed, seed % 20) for seed in range(100, 140)]
    texts += [
        " ".join(random.Random(seed).choices("ab", k=seed % 12)) for seed in range(60)
    ]
    return [
        *EDGE_CASE_DOCUMENTS,
        (9008, apply_random_edits(EDGE_CASE_DOCUMENTS[-2][1], 0, 300)),
        *enumerate(reversed(texts)),
    ]


@given(SETS, SETS, THRESHOLDS)
@settings(deadline=None)
def test_pivot_based_tile_links_match_exact_jaccard(left_sets, right_sets, threshold):
    left_tile, right_tile = (
        Tile.of(RaggedArray.of_rows([sorted(tokens) for tokens in sets], np.uint64))
        for sets in (left_sets, right_sets)
    )
    assert left_tile.links(right_tile, threshold).tolist() == [
        [meets_jaccard_threshold(a, b, threshold) for b in right_sets]
        for a in left_sets
    ]
    expected_self_join = [
        [
            i != j and meets_jaccard_threshold(a, b, threshold)
            for j, b in enumerate(left_sets)
        ]
        for i, a in enumerate(left_sets)
    ]
    assert left_tile.links(left_tile, threshold).tolist() == expected_self_join


@given(
    st.lists(st.frozensets(st.integers(0, 19)), min_size=2, max_size=12),
    st.sampled_from([1, 30, 60, 110]),
    THRESHOLDS,
)
@settings(deadline=None, max_examples=300)
def test_block_skipping_has_no_false_negatives_when_leading_tokens_differ(
    heads, n_shared, threshold
):
    sets = [head | set(range(20, 20 + n_shared)) for head in heads]
    entries = []
    weights = Counter()
    for set_id, tokens in enumerate(sets):
        prefix = sorted(tokens)[: prefix_lengths(threshold, np.array(len(tokens)))]
        entries += [
            (token, len(tokens), set_id, position)
            for position, token in enumerate(prefix)
        ]
    for matches in probe_posting_lists(threshold, np.array(entries).T):
        for left_id, right_id, weight in zip(*matches):
            weights[left_id, right_id] += weight
    expected_pairs = [
        (i, j)
        for j, b in enumerate(sets)
        for i, a in enumerate(sets[:j])
        if meets_jaccard_threshold(a, b, threshold)
    ]
    assert all(weights[pair] >= MATCH_WEIGHT_THRESHOLD for pair in expected_pairs)


def test_posting_list_probe_applies_position_and_length_filters():
    entries = np.array([(7, 20, 1, 0), (7, 20, 2, 1), (7, 20, 3, 2), (7, 17, 4, 0)]).T
    assert [
        np.array(matches).T.tolist()
        for matches in probe_posting_lists(Fraction(9, 10), entries)
    ] == [[[1, 2, MATCH_WEIGHT_THRESHOLD]]]


@pytest.mark.parametrize(
    ("similarity", "broadcast_rows"),
    [
        (SimilarityConfig(3, 0.9), 10_000),
        (SimilarityConfig(5, 0.8, 16, list_entries=4, tile_sets=8), 0),
    ],
)
def test_links_and_components_match_all_pairs_reference(
    spark, similarity, broadcast_rows
):
    rows = make_near_duplicate_corpus()
    docs_df = make_df_with_conflicting_columns(spark, rows)
    expected_rows, expected_ids = reference_similarity_join(
        rows, similarity.width, similarity.exact_threshold
    )
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        assert_rows(link_near_copies(docs_df, similarity), expected_rows)
        deduplicated_df = drop_near_copies(docs_df, similarity)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), expected_ids)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (length, " ".join(f"w{n}" for n in range(length))) for length in (22, 20, 17)
    ]
    linked_df = link_near_copies(
        make_df_with_conflicting_columns(spark, rows),
        SimilarityConfig(3, 0.9, counter_bits=4),
    )
    assert_rows(linked_df, [(22, 20, 20, 1), (20, 18, 20, 1), (17, 15, 17, 0)])


@pytest.mark.parametrize(
    "added", [1, 20], ids=["all alike", "alike only through the original"]
)
def test_deduplicating_large_cluster_needs_few_comparisons_per_tile(spark, added):
    near_duplicates = [
        (n, prose(30) + "".join(f" word{n}.{i}" for i in range(added)))
        for n in range(799)
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, [*near_duplicates, (799, prose(30))]
    )
    original_compare_tiles = jaccard_tiles.compare_tiles
    pair_counts = []

    def compare_tiles_spy(pairs, threshold):
        pair_counts.append(pairs.count())
        return original_compare_tiles(pairs, threshold)

    with patch.object(jaccard_tiles, "compare_tiles", compare_tiles_spy):
        assert_rows(
            drop_near_copies(docs_df, SimilarityConfig(tile_sets=16)).select("doc_id"),
            [(0,)],
        )
    assert sum(pair_counts) <= 3 * 800 / 16


def test_empty_input_returns_no_rows(spark):
    assert (
        link_near_copies(make_df_with_conflicting_columns(spark, [])).isEmpty()
        and drop_near_copies(make_df_with_conflicting_columns(spark, [])).isEmpty()
    )


def test_sample_corpus_matches_all_pairs_reference(spark, data_dir, corpus):
    expected_rows, _ = reference_similarity_join(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), 3, Fraction(9, 10)
    )
    assert_rows(
        queries.near_copies(spark, data_dir), [row[:3] for row in expected_rows]
    )
