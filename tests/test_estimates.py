"""Tests that approximate results stay within their stated error bounds."""

import math
import random

import numpy as np
import pytest

from linkloom.operators import rank_studies, rank_variants
from linkloom.plans import hosts_sql
from linkloom.runtime.scratch import snapshot
from tests import brute_force
from tests.helpers import assert_rows, frame


@pytest.fixture(scope="module")
def host_edges(duck):
    return duck.sql(hosts_sql.HOST_EDGES).fetchall()


def _exact_harmonic_centralities(edges) -> dict:
    sizes = brute_force.ball_sizes(edges)
    return {
        v: float(sum((sizes[d][v] - sizes[d - 1][v]) / d for d in range(1, len(sizes))))
        for v in sizes[0]
    }


def _pair_counts(edges, max_hops: int) -> list:
    sizes = brute_force.ball_sizes(edges)
    return [
        (hops, float(sum(sizes[min(hops, len(sizes) - 1)].values())))
        for hops in range(1, max_hops + 1)
    ]


def _assert_related_estimates_close(rows: list, edges) -> None:
    names, transitions = brute_force.transition_matrix(
        {(src, dst) for src, dst in edges if src != dst}
    )
    index_by_name = {name: i for i, name in enumerate(names)}
    scores = 0.15 * brute_force.expected_visits(transitions)
    np.fill_diagonal(scores, 0)
    exact = np.array(
        [
            scores[index_by_name[source], index_by_name[target]]
            for source, target, _ in rows
        ]
    )
    estimated = np.array([score for *_, score in rows])
    assert exact.min() > 1e-9 and estimated.min() >= 0.02
    assert np.sum(exact >= 0.03) == np.sum(scores >= 0.03)
    assert abs(exact - estimated).max() <= 0.01


def test_rank_estimation_does_not_stop_early_on_long_chain(spark):
    arcs = [(-i, 0) for i in range(1, 10_001)] + [(i, i + 1) for i in range(40)]
    assert_rows(
        rank_variants.estimate_ranks(frame(spark, arcs)),
        brute_force.converged_pagerank(arcs, 1e-12).items(),
        0.1,
    )


@pytest.mark.parametrize(
    "arcs",
    [[(1, 2), (2, 1), (2, 1), (3, 3)], [(1, 2), (2, 3)]],
    ids=["closed", "acyclic"],
)
def test_estimated_ranks_match_pagerank_on_closed_and_acyclic_graphs(spark, arcs):
    estimated_df = rank_variants.estimate_ranks(frame(spark, arcs))
    assert_rows(estimated_df, brute_force.converged_pagerank(arcs, 1e-12).items(), 1e-6)


def test_rank_quantiles_handle_ties_and_empty_input(spark):
    ranks_df = frame(spark, enumerate([0.15] * 8 + [1.0, 9.0]), "id long, rank double")
    assert_rows(
        rank_studies.rank_quantiles(ranks_df, [100, 900, 999]),
        [(100, 0.15, 10), (900, 1.0, 10), (999, 9.0, 10)],
    )
    assert_rows(rank_studies.rank_quantiles(ranks_df.filter("rank < 0")), [])
