"""Other propagation-based scores: approximate and personalized PageRank, and HITS hubs and authorities."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.exact_ranks import EXACT_TOLERANCE
from linkloom.operators.graph import distinct_edges, edge_counts, reverse_edges
from linkloom.operators.pagerank import (
    RESET,
    TOLERANCE,
    sum_deltas,
    arc_factor_column_name,
    run_until_converged,
    propagate_deltas,
    rank_graph,
    init_deltas,
    pending_column_name,
)
from linkloom.operators.propagation import PinnedGraph, pinned_graph
from linkloom.operators.skew import salted_join
from linkloom.runtime.scratch import materialize, snapshot, tidy

TOPICS_PER_PASS = 8


@tidy
def estimate_ranks(
    arcs: DataFrame, max_error: float = 0.1, reset: float = RESET
) -> DataFrame:
    """Estimate ``(id, rank)`` by stopping propagation early, with a relative error of at most ``max_error``.

    Exact ranks result from propagating ``reset`` from every vertex. Once no pending delta exceeds
    ``max_error * reset``, no vertex is missing more than a fraction ``max_error`` of its rank. This
    residual is extrapolated from the decay rate of the deltas and capped at that fraction.
    """
    with rank_graph(arcs) as graph:
        initial = graph.run(init_deltas(graph.vertices(), rank=reset))
        jobs = list(
            propagate_deltas(
                graph, initial.df, EXACT_TOLERANCE, reset, stop_below=max_error * reset
            )
        )
    num_steps, latest = jobs[-1]
    total_pending = latest.df.agg(F.sum(pending_column_name("rank"))).first()[0] or 0.0
    decay = (total_pending / (max(initial.rows, 1) * reset)) ** (1 / num_steps)
    residual = F.least(
        F.coalesce(pending_column_name("rank"), F.lit(0.0)) * (decay / (1 - decay)),
        max_error * F.col("rank"),
    )
    ranks = sum_deltas([initial.df, *(result.df for _, result in jobs)]).join(
        latest.df.drop("rank"), "id", "left"
    )
    return ranks.select("id", (F.col("rank") + residual).alias("rank"))


def discounted_ranks(
    edges: DataFrame, discount_factors: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each vertex's ``rank``, and a ``clean_rank`` with contributions scaled by per-source discount factors."""
    arcs = salted_join(
        snapshot(edge_counts(edges)),
        discount_factors.toDF("src", arc_factor_column_name("clean_rank")),
        ["src"],
        "left",
    )
    with pinned_graph(
        arcs.fillna(1.0, arc_factor_column_name("clean_rank")), memory=True
    ) as graph:
        return run_until_converged(
            graph,
            init_deltas(graph.vertices(), rank=RESET, clean_rank=RESET),
            tolerance,
        )


def personalized_ranks(
    arcs: DataFrame,
    seeds: DataFrame,
    topics: Iterable[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(topic, id, rank)`` with the positive converged ranks propagated from each topic's seeds alone.

    ``seeds`` has one row per ``id`` with an array of its ``topics``. Several topics are batched into each
    message to amortize the cost of a step.
    """
    with rank_graph(arcs) as graph:
        valid_seeds = graph.run(
            seeds.filter(F.array_size("topics") > 0).join(
                graph.vertices(), "id", "left_semi"
            )
        ).df
        ranks = valid_seeds.limit(0).select(
            F.explode("topics").alias("topic"), "id", F.lit(0.0).alias("rank")
        )
        for batch in batched(dict.fromkeys(topics), TOPICS_PER_PASS):
            seed_ranks = {
                f"rank_{i}": F.when(F.array_contains("topics", name), RESET)
                for i, name in enumerate(batch)
            }
            wide_ranks = run_until_converged(
                graph, init_deltas(valid_seeds, **seed_ranks).drop("topics"), tolerance
            )
            by_topic = F.explode(
                F.map_from_arrays(F.lit(list(batch)), F.array(*seed_ranks))
            ).alias("topic", "rank")
            ranks = ranks.unionByName(wide_ranks.select("id", by_topic))
    return ranks.filter(F.col("rank") > 0)


def trust_ranks(
    arcs: DataFrame, trusted: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each vertex's ``rank``, the ``trust`` propagated from the ``trusted`` ids, and their ratio."""
    seeds = trusted.select("id").distinct().withColumn("trust", F.lit(RESET))
    with pinned_graph(edge_counts(arcs), memory=True) as graph:
        initial_trust = graph.run(
            graph.vertices().join(seeds, "id", "left").fillna(0.0, "trust")
        ).df
        scores = run_until_converged(
            graph,
            init_deltas(initial_trust, rank=RESET, trust=F.col("trust")),
            tolerance,
        )
    trust_share = F.least(F.col("trust") / F.col("rank"), F.lit(1.0))
    return scores.select("id", "rank", "trust", trust_share.alias("trust_share"))


def hubs_and_authorities(
    edges: DataFrame, iterations: int = 10, iterations_per_job: int = 5
) -> DataFrame:
    """Compute ``(id, hub, authority)`` with Kleinberg's HITS algorithm, normalizing each score to a maximum of 1.

    The updates are linear, so normalizing once per job gives the same values as normalizing at every step.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")

    def propagate_scores(graph: PinnedGraph, scores: DataFrame) -> DataFrame:
        return graph.receive(graph.send(scores)).agg(F.sum("score").alias("score"))

    def normalize_scores(graph: PinnedGraph, scores: DataFrame) -> DataFrame:
        score_snapshot = graph.run(scores, largest=F.max("score"))
        return score_snapshot.df.withColumn(
            "score", F.col("score") / F.lit(score_snapshot.metrics["largest"] or 1.0)
        )

    links = materialize(distinct_edges(edges))
    with pinned_graph(links) as forward_graph, pinned_graph(
        reverse_edges(links)
    ) as reverse_graph:
        authorities = forward_graph.receive(forward_graph.arcs).agg(
            F.sum(F.lit(1.0)).alias("score")
        )
        for iteration in range(1, iterations):
            if iteration % iterations_per_job == 0:
                authorities = normalize_scores(forward_graph, authorities)
            authorities = propagate_scores(
                forward_graph, propagate_scores(reverse_graph, authorities)
            )
        authorities = normalize_scores(forward_graph, authorities)
        hubs = normalize_scores(
            reverse_graph, propagate_scores(reverse_graph, authorities)
        )
    hits_scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return hits_scores.fillna(0.0, ["hub", "authority"])
