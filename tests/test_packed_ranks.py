"""Tests that packed mode, forced on small graphs, matches the reference ranks without row-based message passing."""

from collections import Counter
from unittest.mock import patch

import pytest

from linkloom.operators import exact_ranks, rank_variants, sites
from linkloom.operators.packed import PACKED_ARCS
from linkloom.operators.pagerank import pagerank_converged, pagerank_fixed, rank_graph
from linkloom.operators.propagation import ARCS_PER_TASK, PinnedGraph
from linkloom.runtime.session import sql_settings
from tests import brute_force
from tests.helpers import assert_rows, frame, random_graph


@pytest.fixture(autouse=True)
def packed(spark):
    with sql_settings(spark, {PACKED_ARCS: 0}), patch.object(
        PinnedGraph, "send", side_effect=AssertionError
    ):
        yield


def test_estimated_ranks_are_within_error_bound(spark):
    arcs = random_graph(1)
    assert_rows(
        rank_variants.estimate_ranks(frame(spark, arcs)),
        brute_force.converged_pagerank(arcs, 1e-12).items(),
        0.1,
    )


def test_splitting_source_across_blocks_preserves_ranks(spark):
    arcs = (
        random_graph(1)
        + [(7, i) for i in range(300)]
        + [(-(2**63), 7), (3, 2**63 - 1), (2**63 - 1, 7)]
    )
    with sql_settings(spark, {ARCS_PER_TASK: 220}):
        with rank_graph(frame(spark, arcs)) as graph:
            assert Counter(graph.cuts)[7] > 1
        ranks = pagerank_converged(frame(spark, arcs), 1e-4, 0.3)
    assert_rows(ranks, brute_force.converged_pagerank(arcs, 1e-4, 0.3).items())


@pytest.mark.parametrize("iterations", [1, 14])
def test_pagerank_fixed_deduplicates_arcs_and_drops_unreached_vertices(
    spark, iterations
):
    arcs = (
        random_graph(1)
        + [(7, i) for i in range(100)] * 3
        + [(i, i + 1) for i in range(200, 220)]
    )
    ranks = pagerank_fixed(frame(spark, arcs).repartition(3), iterations)
    assert_rows(ranks, brute_force.fixed_iteration_pagerank(arcs, iterations).items())


def test_personalized_ranks_are_independent_per_topic(spark):
    seeds = frame(
        spark,
        [(1, ["a"]), (2, ["a", "c"]), (3, []), (9, ["b"])],
        "id long, topics array<string>",
    )
    ranks = rank_variants.personalized_ranks(
        frame(spark, [(1, 2), (2, 3)]), seeds, "abc", tolerance=0.14
    )
    assert_rows(
        ranks,
        [
            ("a", 1, 0.15),
            ("a", 2, 0.2775),
            ("a", 3, 0.1275),
            ("c", 2, 0.15),
            ("c", 3, 0.1275),
        ],
    )


def test_update_ranks_supports_string_ids_via_integer_encoding(spark):
    edges = frame(
        spark,
        [("a", "b"), ("a", "b"), ("a", "é"), ("b", "é")],
        "src string, dst string",
    )
    previous_ranks = frame(
        spark, [("a", 0.4), ("b", 0.15), ("gone", 1.0)], "id string, rank double"
    )
    assert_rows(
        exact_ranks.update_ranks(edges, previous_ranks),
        [("a", 0.15), ("b", 0.21375), ("é", 0.21375 * 1.85)],
    )


def test_rank_balance_includes_duplicate_arcs_dangling_vertices_and_unindexed_pages(
    spark,
):
    index = frame(
        spark,
        [(1, "a.test/x"), (2, "a.test/y"), (3, "b.test/x")],
        "page_id long, page_name string",
    )
    balance = sites.rank_balance(frame(spark, [(9, 1), (1, 2), (1, 2), (1, 3)]), index)
    assert_rows(
        balance,
        [
            ("a.test", 0.185, 0.0925, 0.30725, 0.15),
            ("b.test", 0.0, 0.0, 0.228625, 0.0925),
        ],
    )
