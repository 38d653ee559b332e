"""Community detection, ignoring edge direction."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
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
    is_state_message,
    pinned_graph,
    apply_repeatedly,
)
from linkloom.operators.skew import attach_ends, salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot


@dataclass(frozen=True)
class Communities:
    """Community assignments ``(id, community)`` and their modularity."""

    members: DataFrame
    modularity: float


def _propagate_labels(graph: PinnedGraph, labels: DataFrame) -> DataFrame:
    """Assign each vertex the most frequent label among itself and its neighbors, breaking ties by smallest label."""
    votes = graph.receive(graph.send(labels), "label").agg(
        F.count("*").alias("votes"), F.max("degree").alias("size")
    )
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
    return votes.groupBy("id").agg(
        top_label.alias("label"), F.max("size").alias("size")
    )


def _apply_local_moves(
    graph: PinnedGraph, labels: Snapshot, index: DataFrame, degree_sum: int, seed: int
) -> Snapshot:
    """Move half of the vertices, sampled by name hash, to the neighboring community with the best modularity gain.

    The result's ``modularity`` metric describes the assignments before the moves.
    """
    volumes = labels.df.groupBy("label").agg(F.sum("size").alias("volume"))
    candidates = graph.receive(
        graph.send(salted_join(labels, volumes, ["label"])), "label", "volume"
    ).agg(
        F.count("share").alias("links"),
        F.max(is_state_message()).alias("is_own"),
        F.max(
            F.when(is_state_message(), F.col("size")).otherwise(F.col("degree"))
        ).alias("size"),
    )
    links = F.col("links")
    degree = F.col("size")
    is_current = F.col("is_own")
    gain = links - degree * (
        (F.col("volume") - F.when(is_current, degree).otherwise(0)) / degree_sum
    )
    best_moves = candidates.groupBy("id").agg(
        F.min(F.struct(-gain, ~is_current, "label"))["label"].alias("best"),
        F.max(F.when(is_current, F.col("label"))).alias("own"),
        F.max("size").alias("size"),
        F.sum(
            F.when(
                is_current,
                (links - degree * (F.col("volume") / degree_sum)) / degree_sum,
            )
        ).alias("quality"),
    )
    label = F.when(F.xxhash64(F.lit(seed), "name") > 0, F.col("best")).otherwise(
        F.col("own")
    )
    updated = best_moves.join(index, "id").select(
        "id", label.alias("label"), "size", "quality"
    )
    return graph.run(updated, modularity=F.sum("quality"))


def modularity(edges: DataFrame | Snapshot, assignments: DataFrame) -> float:
    """Compute Newman's modularity of ``(id, community)`` assignments over distinct undirected edges."""
    community_edges = (
        attach_ends(edges, assignments)
        .select("src_community", "dst_community")
        .toDF("src", "dst")
    )
    stats = (
        to_bidirectional_edges(community_edges)
        .groupBy("src")
        .agg(
            F.count_if(F.col("src") == F.col("dst")).alias("inside"),
            F.count("*").alias("volume"),
        )
    )
    internal, degree_sum, sum_squares = stats.agg(
        F.sum("inside"), F.sum("volume"), F.sum(F.pow("volume", 2))
    ).first()
    return internal / degree_sum - sum_squares / degree_sum**2 if degree_sum else 0.0


def _build_connected_communities(
    edges: Snapshot, intra_edges: DataFrame, vertices: DataFrame
) -> Communities:
    members = materialize(
        weak_components(intra_edges, vertices).select(
            "id", F.col("component").alias("community")
        )
    )
    return Communities(members, modularity(edges, members))


def find_communities(
    edges: DataFrame, lpa_iterations: int = 5, least_gain: float = 0.002
) -> Communities:
    """Group non-isolated vertices into connected communities, each identified by its smallest vertex id.

    Label propagation produces the initial assignments, and local moves refine them until the modularity gain falls
    below ``least_gain``. The best communities are split into connected components, which never lowers modularity.
    Vertices are encoded as integers in name order, so the steps shuffle integers without changing tie-breaking.
    """
    if not least_gain > 0:
        raise ValueError("least_gain must be positive")
    encoded_edges, index = encode_graph(to_undirected_edges(edges))
    undirected = snapshot(encoded_edges)
    degrees = materialize(out_degrees(to_bidirectional_edges(undirected.df), "degree"))
    bidirectional = to_bidirectional_edges(attach_ends(undirected, degrees))
    degree = F.when(F.col("forward"), F.col("dst_degree")).otherwise(
        F.col("src_degree")
    )

    with pinned_graph(
        bidirectional.select("src", "dst", degree.alias("degree")), memory=True
    ) as graph:
        initial_labels = graph.vertices().withColumn("label", F.col("id"))
        labels = graph.run(
            apply_repeatedly(
                lambda state: _propagate_labels(graph, state),
                initial_labels,
                lpa_iterations,
            )
        )
        best, best_score = labels, -1.0
        for iteration in itertools.count():
            updated = _apply_local_moves(
                graph, labels, index, max(1, 2 * undirected.rows), iteration
            )
            score = round(updated.metrics["modularity"] or 0.0, 9)
            gain = score - best_score
            if gain > 0:
                best, best_score = labels, score
            if gain < least_gain:
                break
            labels = updated

    intra_edges = attach_ends(undirected, best.df.select("id", "label")).filter(
        F.col("src_label") == F.col("dst_label")
    )
    communities = _build_connected_communities(
        undirected, intra_edges, degrees.select("id")
    )
    # Fall back to the graph's connected components, whose modularity is never negative.
    if communities.modularity < 0:
        communities = _build_connected_communities(
            undirected, undirected.df, degrees.select("id")
        )
    decoded = attach_ends(communities.members.toDF("src", "dst"), index)
    return Communities(
        decoded.selectExpr("src_name AS id", "dst_name AS community"),
        communities.modularity,
    )
