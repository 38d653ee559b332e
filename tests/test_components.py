"""Tests for connected components and bow-tie regions against brute-force reference implementations."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.operators import components
from linkloom.operators.packed import PACKED_ARCS
from linkloom.operators.propagation import PinnedGraph
from linkloom.operators.stars import star_batches
from linkloom.plans import structure
from linkloom.runtime.session import sql_settings
from tests import brute_force
from tests.helpers import assert_rows, frame, random_graph

RING = [(i, i % 20 + 1) for i in range(1, 21)]
CHAINED_PAIRS = [
    arc for i in range(30, 46, 2) for arc in [(i, i + 1), (i + 1, i), (i + 1, i + 2)]
]
SINGLETON_ARCS = [(50, 50), (51, 52), (52, 52)]
MIXED_GRAPH = (
    random_graph(4, vertices=30, arcs=25)
    + RING
    + CHAINED_PAIRS
    + SINGLETON_ARCS
    + [(20, 30)]
)


def _expected_wcc_rows(arcs):
    members_by_id = {
        min(members): members
        for members in brute_force.weakly_connected_components(arcs)
    }
    return [
        (vertex, component_id, len(members))
        for component_id, members in members_by_id.items()
        for vertex in members
    ]


def _expected_scc_rows(arcs):
    adjacency = brute_force.directed_adjacency(arcs)
    rows = []
    for members in brute_force.strongly_connected_components(arcs):
        successors = {dst for src in members for dst in adjacency.get(src, ())}
        component_fields = (
            min(members),
            len(members),
            bool(successors) and successors <= members,
        )
        rows += [(vertex, *component_fields) for vertex in members]
    return rows


@pytest.fixture(scope="module")
def page_arcs(duck):
    return duck.sql("SELECT DISTINCT src, dst FROM page_arcs").fetchall()


def test_weak_components_with_long_chain_and_singletons(spark, as_if_large):
    arcs = [(i + 1, i) for i in range(100, 400)] + MIXED_GRAPH
    assert_rows(
        components.weak_components(frame(spark, arcs)), _expected_wcc_rows(arcs)
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1),
    st.sampled_from([1, 1 << 20]),
)
def test_star_batches_preserve_connectivity(edges, chunk_bytes):
    src, dst = np.array(edges).T
    table = pa.table(
        {
            "src": src,
            "dst": dst,
            "src_priority": src * 7 % 11,
            "dst_priority": dst * 7 % 11,
        }
    )
    batches = star_batches(table.to_batches(max_chunksize=5), chunk_bytes)
    star_edges = [
        (row["src"], row["dst"]) for batch in batches for row in batch.to_pylist()
    ]
    assert_rows(
        _expected_wcc_rows(star_edges),
        _expected_wcc_rows([edge for edge in edges if edge[0] != edge[1]]),
    )


def test_strong_components_with_cycles_chains_and_spider_traps(spark, as_if_large):
    assert_rows(
        components.strong_components(frame(spark, MIXED_GRAPH)),
        _expected_scc_rows(MIXED_GRAPH),
    )


@pytest.mark.parametrize(
    "arcs",
    [
        pytest.param(
            [
                (1, 2),
                (2, 1),
                (7, 8),
                (8, 7),
                (5, 7),
                (6, 7),
                (7, 9),
                (7, 1),
                (2, 3),
                (20, 21),
            ],
            id="equal cores",
        ),
        pytest.param([(3, 2), (2, 1), (3, 4), (5, 6)], id="no cycle"),
    ],
)
def test_bow_tie_core_can_exclude_highest_degree_vertex(spark, arcs):
    assert_rows(
        components.bow_tie_regions(frame(spark, arcs)),
        brute_force.bow_tie(arcs).items(),
    )


def test_packed_graph_search_avoids_row_based_label_propagation(spark):
    hub_arcs = [(7, i) for i in range(100, 300)] + [
        (-(2**63), 7),
        (3, 2**63 - 1),
        (2**63 - 1, 7),
    ]
    arcs = (
        random_graph(4, vertices=30, arcs=25)
        + RING
        + RING
        + CHAINED_PAIRS[:6]
        + SINGLETON_ARCS
        + [(20, 30)]
        + hub_arcs
    )
    with sql_settings(spark, {PACKED_ARCS: 0}), patch.object(
        PinnedGraph, "send", side_effect=AssertionError
    ):
        assert_rows(
            components.strong_components(frame(spark, arcs)), _expected_scc_rows(arcs)
        )
        bow_tie_arcs = RING + SINGLETON_ARCS + [(0, 1), (1, 30)]
        assert_rows(
            components.bow_tie_regions(frame(spark, bow_tie_arcs)),
            brute_force.bow_tie(bow_tie_arcs).items(),
        )


def test_weak_components_on_sample_graph(spark, data_dir, page_arcs):
    assert_rows(
        structure.weak_components(spark, data_dir), _expected_wcc_rows(page_arcs)
    )


def test_strong_components_on_sample_graph(spark, data_dir, page_arcs):
    assert_rows(
        structure.strong_components(spark, data_dir), _expected_scc_rows(page_arcs)
    )


def test_bow_tie_on_sample_graph(spark, data_dir, page_arcs):
    assert_rows(
        structure.bow_tie_regions(spark, data_dir),
        brute_force.bow_tie(page_arcs).items(),
    )
