"""Graph cohesion metrics that ignore edge direction: triangle counts and k-core decomposition."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.components import weak_components
from linkloom.operators.graph import (
    to_bidirectional_edges,
    encode_graph,
    to_undirected_edges,
    out_degrees,
)
from linkloom.operators.propagation import (
    PinnedGraph,
    Step,
    is_state_message,
    pinned_graph,
)
from linkloom.operators.skew import attach_ends, salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbor_count, triangles, clustering)`` for every non-isolated vertex.

    Each edge is oriented toward its higher-degree endpoint. With ``m`` edges, this bounds the
    out-degree by ``sqrt(2m)``, even for hubs, and each triangle is found exactly once by
    intersecting two adjacency lists.
    """
    undirected = snapshot(to_undirected_edges(edges))
    degrees = materialize(
        out_degrees(to_bidirectional_edges(undirected.df), "neighbor_count")
    )
    is_forward = F.col("src_neighbor_count") <= F.col("dst_neighbor_count")
    src, dst = F.col("src"), F.col("dst")
    oriented = snapshot(
        attach_ends(undirected, degrees).select(
            F.when(is_forward, src).otherwise(dst).alias("src"),
            F.when(is_forward, dst).otherwise(src).alias("dst"),
        )
    )
    adjacency = oriented.df.groupBy(src.alias("id")).agg(
        F.collect_list("dst").alias("above")
    )
    triangles = attach_ends(oriented, adjacency).select(
        "src", "dst", F.explode(F.array_intersect("src_above", "dst_above"))
    )
    triangle_vertices = triangles.select(
        F.explode(F.array(*triangles.columns)).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))

    k = F.col("neighbor_count").cast("double")
    clustering = F.when(k > 1, F.col("triangles") / (k * (k - 1) / 2)).otherwise(0.0)
    return (
        degrees.join(counts, "id", "left")
        .fillna(0, "triangles")
        .withColumn("clustering", clustering)
    )


def _h_index_step(graph: PinnedGraph, low: int, high: int) -> Step:
    """Build a step that lowers each core estimate in ``(low, high]`` to the h-index of the neighbors' estimates.

    Neighbors are pre-aggregated by estimate, which keeps window partitions small even for hubs.
    """
    core, current = F.col("core"), F.max("own")
    histogram_aggs = [
        F.count("share").alias("neighbors"),
        F.max(F.when(is_state_message(), core)).alias("own"),
    ]
    h_candidate = F.least(
        core, F.sum("neighbors").over(Window.partitionBy("id").orderBy(core.desc()))
    )
    updated = F.when(
        (current > low) & (current <= high), F.least(current, F.max("supported"))
    ).otherwise(current)
    update_aggs = [
        updated.alias("core"),
        current.alias("before"),
        (updated != current).alias("changed"),
    ]

    def step(state: DataFrame) -> DataFrame:
        histogram = graph.receive(graph.send(state), "core").agg(*histogram_aggs)
        return (
            histogram.withColumn("supported", h_candidate)
            .groupBy("id")
            .agg(*update_aggs)
        )

    return step


@tidy
def _cascade_decrements(ties: Snapshot, values: DataFrame) -> DataFrame:
    """Propagate core estimate decrements along entire chains in one pass.

    A vertex's slack is its number of neighbors at or above its estimate, minus that estimate. Without slack, losing
    one forces a decrement. Connected no-slack vertices with equal estimates thus all decrement if any slack is negative.
    """
    support = F.count_if(F.col("src_core") >= F.col("dst_core"))
    slack = (
        attach_ends(ties, values)
        .groupBy("dst", "dst_core")
        .agg(support - F.col("dst_core"))
    )
    critical_vertices = materialize(
        slack.toDF("id", "core", "spare").filter(F.col("spare") <= 0)
    )
    critical_edges = attach_ends(ties, critical_vertices.drop("spare")).filter(
        F.col("src_core") == F.col("dst_core")
    )
    groups = snapshot(weak_components(critical_edges).join(critical_vertices, "id"))
    affected = salted_join(
        groups,
        groups.df.filter(F.col("spare") < 0).select("component").distinct(),
        ["component"],
    )
    estimates = values.union(affected.select("id", F.col("core") - 1))
    return materialize(estimates.groupBy("id").agg(F.min("core").alias("core")))


@tidy
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, core_number)``: the largest ``k`` for which the vertex is in a subgraph of minimum degree ``k``.

    Each vertex's estimate starts at its degree and converges to its core number by repeatedly taking the h-index of
    its neighbors' estimates. A decrease only affects estimates between its old and new values, so the algorithm runs
    in short phases, each limited to edges into vertices that can still be affected. Decreases that continue after two
    phases are propagating along chains, which are then decremented in bulk. Steps shuffle integer ids instead of names.
    """
    encoded_edges, index = encode_graph(to_undirected_edges(edges))
    active_edges = snapshot(to_bidirectional_edges(encoded_edges).drop("forward"))
    states = [materialize(out_degrees(active_edges.df, "core"))]
    low = 0
    high = active_edges.rows
    changed, core = F.col("changed"), F.col("core")
    range_metrics = {
        "low": F.min(F.when(changed, core)),
        "high": F.max(F.when(changed, F.col("before"))),
    }
    for phase in itertools.count(1):
        with pinned_graph(active_edges.df, memory=True) as graph:
            updated = graph.settle(
                states[-1],
                _h_index_step(graph, low, high),
                6,
                max_jobs=3,
                **range_metrics,
            )
        states.append(updated.df.select("id", "core"))
        if not updated.metrics["changed"]:
            break
        low = updated.metrics["low"]
        high = updated.metrics["high"]
        affected = updated.df.filter((core > low) & (core <= high)).select(
            F.col("id").alias("dst")
        )
        active_edges = snapshot(
            salted_join(active_edges, affected, ["dst"], "left_semi")
        )
        if phase > 1:
            states[-1] = _cascade_decrements(active_edges, states[-1])
    cores = (
        reduce(DataFrame.union, states)
        .groupBy("id")
        .agg(F.min(core).cast("int").alias("core_number"))
    )
    return cores.join(index, "id").selectExpr("name AS id", "core_number")
