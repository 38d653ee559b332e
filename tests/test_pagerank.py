"""Tests for the ranking algorithms on small graphs with known or directly computable results."""

from unittest.mock import patch

import pytest

from linkloom.operators import exact_ranks, rank_studies, rank_variants
from linkloom.operators.pagerank import (
    iterate_ranks,
    label_ranks,
    pagerank_converged,
    pagerank_fixed,
    rank_step,
    with_normalized_rank,
)
from linkloom.operators.propagation import ARCS_PER_TASK, pinned_graph
from linkloom.operators.skew import HOT_KEY_ROWS
from linkloom.runtime.session import sql_settings
from tests import brute_force
from tests.crawls import day
from tests.helpers import assert_rows, frame, random_graph, recorded_jobs

# A duplicate arc, a self-loop, a dangling vertex, and a chain that pagerank_fixed drops one vertex at a time.
EDGE_CASE_ARCS = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 4), (5, 1), (6, 5)]


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [
        (0, {1: 1.0, 2: 1.0, 3: 1.0, 5: 1.0, 6: 1.0}),
        (1, {1: 1.85, 2: 0.575, 3: 1.0, 4: 0.575, 5: 1.0}),
        (2, {1: 1.48875, 2: 0.93625, 3: 1.36125, 4: 0.575}),
    ],
)
def test_pagerank_fixed_matches_known_ranks(spark, iterations, expected):
    assert_rows(
        pagerank_fixed(frame(spark, EDGE_CASE_ARCS), iterations), expected.items()
    )


def test_pagerank_converged_matches_known_ranks(spark):
    expected = [0.990161991, 0.711091795, 0.748710387, 0.468164489, 0.2775, 0.15]
    assert_rows(
        pagerank_converged(frame(spark, EDGE_CASE_ARCS)),
        enumerate(expected, 1),
        tolerance=1e-8,
    )


def test_splitting_hubs_preserves_ranks(spark, as_if_large):
    graphs = {"a": random_graph(1), "b": random_graph(1)[::2]}
    arcs = frame(
        spark,
        [(g, *arc) for g, rows in graphs.items() for arc in rows],
        "g string, src long, dst long",
    )
    fixed = [
        (g, *rank)
        for g, rows in graphs.items()
        for rank in brute_force.fixed_iteration_pagerank(rows, 14, 0.3).items()
    ]
    converged = [
        (g, *rank)
        for g, rows in graphs.items()
        for rank in brute_force.converged_pagerank(rows, 1e-3, 0.3).items()
    ]
    assert_rows(pagerank_fixed(arcs, 14, 0.3, by=["g"]), fixed)
    assert_rows(pagerank_converged(arcs, 1e-3, 0.3, by=["g"]), converged)


@pytest.mark.parametrize("hot_key_rows", [10_000, 6], ids=["hashed", "in ranges"])
@pytest.mark.parametrize("chain", [0, 20], ids=["rank stays", "rank moves on"])
def test_later_jobs_prune_inactive_arcs_and_preserve_ranks(spark, hot_key_rows, chain):
    arcs = [(-i, 0) for i in range(1, 300)] + [(-1, -i) for i in range(2, 20)]
    arcs += [(i, i + 1) for i in range(chain + 1)] + [(chain + 1, chain)]
    with (
        sql_settings(spark, {HOT_KEY_ROWS: hot_key_rows}),
        patch("linkloom.operators.propagation._LEAST_ARCS_PER_TASK", 120),
        recorded_jobs() as jobs,
    ):
        ranks = pagerank_converged(frame(spark, arcs), 1e-3, 0.3)
    assert_rows(ranks, brute_force.converged_pagerank(arcs, 1e-3, 0.3).items())
    assert jobs[-2].sources < jobs[0].sources / 10


def test_encoding_string_ids_in_large_graph_preserves_ranks(spark):
    graphs = {
        g: [(f"page {src}", f"page {dst}") for src, dst in random_graph(1)[::g]]
        for g in (1, 2)
    }
    arcs = frame(
        spark,
        [(g, *arc) for g, rows in graphs.items() for arc in rows],
        "g int, src string, dst string",
    )
    expected = [
        (g, *rank)
        for g, rows in graphs.items()
        for rank in brute_force.converged_pagerank(rows, 0.02).items()
    ]
    with sql_settings(spark, {ARCS_PER_TASK: 100}):
        assert_rows(pagerank_converged(arcs, 0.02, by=["g"]), expected)


def test_discount_reduces_contributions_without_deactivating_source(spark):
    credit = frame(spark, [(1, 0.5), (2, 0.0001)], "id long, credit double")
    ranks = rank_variants.discounted_ranks(frame(spark, [(1, 2), (2, 3)]), credit)
    assert_rows(
        ranks,
        [
            (1, 0.15, 0.15),
            (2, 0.2775, 0.21375),
            (3, 0.385875, 0.15 + 0.85 * 0.21375 * 0.0001),
        ],
    )


def test_normalized_ranks_match_graphx(spark, tmp_path):
    arcs = random_graph(5)
    (tmp_path / "arcs").write_text("".join(f"{src}\t{dst}\n" for src, dst in arcs))
    jvm = spark._jvm.org.apache.spark
    level = jvm.storage.StorageLevel.MEMORY_ONLY()
    graph = jvm.graphx.GraphLoader.edgeListFile(
        spark._jsc.sc(), str(tmp_path / "arcs"), False, 1, level, level
    )
    expected = [
        (pair._1(), pair._2())
        for pair in graph.ops().pageRank(0.001, 0.15).vertices().toJavaRDD().collect()
    ]
    assert_rows(
        with_normalized_rank(pagerank_converged(frame(spark, arcs), 0.001)).drop(
            "rank"
        ),
        expected,
    )


def test_clearing_cached_arcs_preserves_ranks(spark, as_if_large):
    edges = set(random_graph(2))
    with pinned_graph(frame(spark, edges)) as graph:
        ranks = iterate_ranks(graph, 2, {"rank": 0.15})
        spark.catalog.clearCache()
        ranks = graph.run(rank_step(graph, ranks, {"rank": 0.15})).df
    assert_rows(ranks, brute_force.fixed_iteration_pagerank(edges, 3).items())


def test_topics_are_ranked_independently_across_multiple_passes(spark):
    topics = [f"t{i}" for i in range(rank_variants.TOPICS_PER_PASS + 1)]
    seeds = frame(
        spark,
        [(1, ["t0"]), (2, ["t0", topics[-1]]), (3, []), (9, ["t1"])],
        "id long, topics array<string>",
    )
    ranks = rank_variants.personalized_ranks(
        frame(spark, [(1, 2), (2, 3)]), seeds, topics + topics, tolerance=0.14
    )
    expected = [
        ("t0", 1, 0.15),
        ("t0", 2, 0.2775),
        ("t0", 3, 0.1275),
        (topics[-1], 2, 0.15),
        (topics[-1], 3, 0.1275),
    ]
    assert_rows(ranks, expected)


def test_iteration_trace_drops_all_vertices_of_acyclic_graph(spark):
    trace = rank_studies.iteration_trace(frame(spark, [(1, 2), (2, 3)]), iterations=4)
    nonempty_iterations = [
        (0, 2, 0, 2.0, None),
        (1, 2, 1, 2.0, 0.0),
        (2, 1, 1, 1.0, 0.0),
    ]
    assert_rows(
        trace, [*nonempty_iterations, (3, 0, 1, 0.0, None), (4, 0, 0, 0.0, None)]
    )


@pytest.mark.parametrize(
    "parameters",
    [{"tolerance": 0}, {"tolerance": float("nan")}, {"reset": 0}, {"reset": 1}],
)
def test_rejects_invalid_convergence_parameters(spark, parameters):
    with pytest.raises(ValueError):
        pagerank_converged(frame(spark, EDGE_CASE_ARCS), **parameters)


def test_label_ranks_returns_one_row_per_matching_index_entry(spark):
    ranks = frame(spark, [(1, 0.5), (2, 0.25)], "id long, rank double")
    index = frame(
        spark, [(1, "a"), (1, "a"), (1, "b"), (9, "c")], "id long, name string"
    )
    assert_rows(label_ranks(ranks, index), [("a", 0.5), ("a", 0.5), ("b", 0.5)])


def test_pagerank_probability_matches_closed_form_solution(spark):
    vertices, transitions = brute_force.transition_matrix(EDGE_CASE_ARCS)
    transitions[transitions.sum(axis=1) == 0] = 1 / len(vertices)
    solution = 0.15 * brute_force.expected_visits(transitions).mean(axis=0)
    assert_rows(
        exact_ranks.pagerank_probability(frame(spark, EDGE_CASE_ARCS)),
        zip(vertices, solution, strict=True),
        1e-7,
    )


def test_extrapolation_is_accurate_on_cyclic_graphs(spark):
    cycles = [
        (100 * size + i, 100 * size + (i + 1) % size)
        for size in (3, 16)
        for i in range(size)
    ]
    edges = [*cycles, (1, 300), (2, 1_600), (3, 1_600)]
    expected = brute_force.converged_pagerank(edges, 1e-13, reset=0.25)
    assert_rows(
        exact_ranks.exact_ranks(frame(spark, edges), reset=0.25), expected.items(), 1e-7
    )


def test_update_ranks_matches_full_recompute_after_adding_and_removing_edges(spark):
    previous_ranks = frame(
        spark,
        brute_force.converged_pagerank(set(EDGE_CASE_ARCS), 1e-13).items(),
        "id long, rank double",
    )
    updated_edges = set(EDGE_CASE_ARCS) - {(6, 5), (3, 3)} | {(2, 7), (8, 2)}
    expected = brute_force.converged_pagerank(updated_edges, 1e-13)
    assert_rows(
        exact_ranks.update_ranks(frame(spark, updated_edges), previous_ranks),
        expected.items(),
        1e-7,
    )


def test_rank_history_compares_only_consecutive_months(spark):
    rows = [
        ("a", "b", day(1, 1)),
        ("b", "a", day(28, 2, 23)),
        ("a", "b", day(1, 4, 0)),
        ("x", "y", None),
    ]
    with sql_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        history = rank_studies.rank_history(
            frame(spark, rows, "src string, dst string, seen_at timestamp")
        ).collect()
    places_gained = {
        (row.month_start.month, row.id): row.places_gained for row in history
    }
    assert places_gained == {
        (1, "a"): None,
        (1, "b"): None,
        (2, "a"): 1,
        (2, "b"): -1,
        (4, "a"): None,
        (4, "b"): None,
    }
