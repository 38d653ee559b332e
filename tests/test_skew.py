"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from linkloom.operators import graph
from linkloom.operators.ordering import number_rows, top_per_group, top_ranked
from linkloom.operators.propagation import ARCS_PER_TASK, pinned_graph
from linkloom.operators.skew import (
    HOT_KEY_ROWS,
    HotKeys,
    attach_ends,
    salted_join,
    two_sided_salted_join,
)
from linkloom.runtime.session import ROWS_PER_TASK, sql_settings
from tests.helpers import assert_rows, frame, random_graph, collect_rows

SKEWED_LEFT_ROWS = [(1, i) for i in range(40)] + [(2, 0)] * 20 + [(3, 0), (4, 0)]


def _max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = frame(spark, SKEWED_LEFT_ROWS, "key int, a int")
    right = frame(spark, [(1, 7), (1, 8), (3, 9), (5, 0)], "key int, b int")
    assert_rows(salted_join(left, right, ["key"], how), left.join(right, "key", how))


def test_two_sided_salted_join_matches_unsalted_join(spark, as_if_large):
    left = frame(spark, SKEWED_LEFT_ROWS, "key int, a int")
    right = frame(
        spark,
        [(key, i) for key in (1, 3) for i in range(25)] + [(2, 0)],
        "key int, b int",
    )
    assert_rows(two_sided_salted_join(left, right, ["key"]), left.join(right, "key"))


def test_attach_ends_joins_src_and_dst_attributes(spark, as_if_large):
    arcs = random_graph(1)
    names = {src: str(src) for src, _ in arcs}
    joined = attach_ends(
        frame(spark, arcs), frame(spark, names.items(), "id long, name string"), "left"
    )
    expected = [(src, dst, names[src], names.get(dst)) for src, dst in arcs]
    assert_rows(joined.select("src", "dst", "src_name", "dst_name"), expected)


def test_hot_key_is_distributed_across_partitions(spark):
    src = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    arcs = spark.range(0, 300_000, 1, 8).select(src, "id").toDF("src", "dst")
    with sql_settings(spark, {HOT_KEY_ROWS: 2_000, ARCS_PER_TASK: 20_000}):
        hot_keys = HotKeys.find(arcs, ["src"])
        assert [row.src for row in hot_keys.table.collect()] == [0]
        assert (
            _max_partition_fraction(
                hot_keys.scatter(arcs).repartition(16, *hot_keys.join_keys)
            )
            < 0.15
        )
        with pinned_graph(arcs) as pinned:
            assert _max_partition_fraction(pinned.arcs) < 0.15
            assert pinned.send(spark.range(1)).agg(F.sum("share")).first()[
                0
            ] == pytest.approx(1)


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    rows = sorted(
        [("big", i) for i in range(300)]
        + [(f"small{i}", 0) for i in range(9)]
        + [("", 5), ("", 6)]
    )
    df = frame(spark, random.Random(0).sample(rows, len(rows)), "g string, v int")
    assert_rows(
        number_rows(df, ["g", "v"], "n"), [(*row, i) for i, row in enumerate(rows)]
    )
    ranked_rows = [(g, v, sum(h == g and w >= v for h, w in rows)) for g, v in rows]
    assert_rows(number_rows(df, [F.desc("v")], "n", by=["g"], start=1), ranked_rows)
    assert_rows(
        top_per_group(df, ["g"], [F.desc("v")], 2),
        [row for row in ranked_rows if row[2] <= 2],
    )
    assert_rows(top_per_group(df, ["g"], [F.desc("v")], 5_000), ranked_rows)


def test_near_ties_are_ordered_by_key_bytes(spark):
    ranks = frame(
        spark,
        [("\U0001f600", 0.5 + 1e-12), ("￿", 0.5), ("Z", 0.5), ("a", 0.7)],
        "id string, rank double",
    )
    assert [row[0] for row in collect_rows(top_ranked(ranks))] == [
        "a",
        "Z",
        "￿",
        "\U0001f600",
    ]
    assert collect_rows(top_ranked(ranks, 2)) == [("a", 0.7, 1), ("Z", 0.5, 2)]


def test_graph_encoding_round_trips(spark, as_if_large):
    edges = [(str(src), str(dst)) for src, dst in random_graph(2)] + [("", "é")]
    arcs, index = graph.encode_graph(frame(spark, edges, "src string, dst string"))
    assert_rows(
        index,
        [
            (name, i)
            for i, name in enumerate(
                sorted({vertex for edge in edges for vertex in edge})
            )
        ],
    )
    assert_rows(graph.decode_graph(arcs, index).select("src", "dst"), set(edges))


def test_concatenated_chunks_match_adjacency_lists(spark, as_if_large):
    edges = graph.merge_edges(
        frame(spark, random_graph(3)), frame(spark, random_graph(3)[:9])
    )
    adjacency = {}
    for src, _, neighbors in sorted(
        collect_rows(graph.adjacency_chunks(edges, chunk_size=4))
    ):
        assert len(neighbors) <= 4
        adjacency[src] = adjacency.get(src, []) + neighbors
    assert_rows(
        graph.adjacency(edges),
        [(src, len(neighbors), neighbors) for src, neighbors in adjacency.items()],
    )


def test_single_input_split_is_repartitioned_before_degree_aggregation(spark, capsys):
    arcs = spark.range(0, 20_000, 1, 1).selectExpr("id % 2 * id AS src", "id AS dst")
    with sql_settings(spark, {ROWS_PER_TASK: 1_000}):
        assert _max_partition_fraction(graph.repartition_edges_by_range(arcs)) < 0.1
        summary = graph.graph_summary(arcs)
    summary.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("rangepartitioning")[1]
    assert_rows(summary, [(20_000, 20_000, 10_001, 20_000, 9_999, 0, 10_000, 1)])
