"""Tests for host similarity, cohesion and community detection on graphs with web directories, mirrors and hubs."""

import itertools
import random

import duckdb
import pytest

from linkloom.operators import cocitation, cohesion, communities, mirrors
from linkloom.plans import hosts, hosts_sql
from tests import brute_force
from tests.helpers import arrow_table, assert_rows, frame

STRING_EDGE_SCHEMA = "src string, dst string"


def _make_dense_graph() -> list[tuple[str, str]]:
    rng = random.Random(5)
    names = [f"h{i}" for i in range(60)]
    adjacency = {
        name: {"hub", *rng.sample(names, rng.choice([1, 2, 4, 6, 9, 25]))}
        for name in names[:40]
    }
    for i, original in enumerate(names[:12]):
        adjacency[f"copy{i}"] = adjacency[names[i % 3]]
        adjacency[f"near{i}"] = set(sorted(adjacency[original])[i % 2 :]) | {f"own{i}"}
    adjacency |= {
        "directory": set(names),
        "Directory": set(names),
        "": {"h0", "h1", ""},
    }
    edges = [
        (src, dst) for src, targets in adjacency.items() for dst in sorted(targets)
    ]
    return edges + edges[:20]


DENSE_EDGES = _make_dense_graph()


@pytest.fixture(scope="module")
def crowded_sql(spark):
    duck = duckdb.connect()
    duck.register(
        "host_links", arrow_table(DENSE_EDGES, "src_host string, dst_host string")
    )
    return lambda sql: duck.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def host_edges(duck):
    return duck.sql(hosts_sql.HOST_EDGES).fetchall()


@pytest.mark.parametrize("narrow_limit", [0, 30, 100])
def test_cocitation_is_exact_across_out_degree_thresholds(
    spark, crowded_sql, narrow_limit
):
    cocited_df = cocitation.cocited(
        frame(spark, DENSE_EDGES, STRING_EDGE_SCHEMA), narrow_limit=narrow_limit
    )
    assert_rows(cocited_df, crowded_sql(hosts_sql.COCITED_HOSTS))


def test_cocitation_is_exact_with_hot_keys_split(spark, as_if_large, crowded_sql):
    assert_rows(
        cocitation.cocited(
            frame(spark, DENSE_EDGES, STRING_EDGE_SCHEMA), narrow_limit=7
        ),
        crowded_sql(hosts_sql.COCITED_HOSTS),
    )


def test_cocitation_is_exact_when_high_degree_source_count_exceeds_cap(spark):
    rng = random.Random(8)
    edges = [
        (f"s{src}", f"t{dst}")
        for src in range(80)
        for dst in rng.sample(range(150), rng.randrange(8, 30))
    ]
    duck = duckdb.connect()
    duck.register("host_links", arrow_table(edges, "src_host string, dst_host string"))
    cocited_df = cocitation.cocited(
        frame(spark, edges, STRING_EDGE_SCHEMA), narrow_limit=2, block_size=4
    )
    assert_rows(cocited_df, duck.sql(hosts_sql.COCITED_HOSTS).fetchall())


def test_cocitation_avoids_pair_explosion_for_duplicate_directories(spark):
    num_copies, num_targets = 80, 3_000
    edges_df = spark.range(num_copies * num_targets).selectExpr(
        f"-1 - id div {num_targets} AS src", f"id % {num_targets} AS dst"
    )
    expected = [
        (target, 1, 0 if target else 1, num_copies, 1.0)
        for target in range(num_targets)
    ]
    assert_rows(cocitation.cocited(edges_df, k=1), expected)


def test_finds_all_mirror_pairs(spark, as_if_large, crowded_sql):
    expected = crowded_sql(hosts_sql.MIRROR_HOSTS)
    assert (
        min(expected["jaccard"].to_pylist()) < max(expected["jaccard"].to_pylist()) == 1
    )
    assert_rows(
        mirrors.mirror_pairs(frame(spark, DENSE_EDGES, STRING_EDGE_SCHEMA)), expected
    )


def test_triangle_counts_on_graph_with_hubs(spark, as_if_large, crowded_sql):
    assert_rows(
        cohesion.triangle_counts(frame(spark, DENSE_EDGES, STRING_EDGE_SCHEMA)),
        crowded_sql(hosts_sql.HOST_TRIANGLES),
    )


def test_core_numbers_on_graph_with_long_chain(spark, as_if_large):
    edges = DENSE_EDGES + [
        ("hub", "t0"),
        ("alone", "alone"),
        *((f"t{i}", f"t{i + 1}") for i in range(20)),
    ]
    assert_rows(
        cohesion.core_numbers(frame(spark, edges, STRING_EDGE_SCHEMA)),
        brute_force.core_numbers(edges).items(),
    )


def test_core_numbers_on_sample_graph(spark, data_dir, host_edges):
    assert_rows(
        hosts.host_core_numbers(spark, data_dir),
        brute_force.core_numbers(host_edges).items(),
    )


def test_detects_bridged_cliques_as_separate_communities(spark):
    cliques = [[f"{group}{i}" for i in range(5)] for group in "abc"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [("a4", "b4"), ("b3", "c3"), ("x", "x")]
    result = communities.find_communities(frame(spark, edges, STRING_EDGE_SCHEMA))
    assert_rows(
        result.members, [(name, clique[0]) for clique in cliques for name in clique]
    )
