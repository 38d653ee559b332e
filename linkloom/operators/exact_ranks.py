"""Full-precision PageRank, computed from scratch or incrementally from previous ranks.

The exact ranks of a graph solve ``r(v) = reset + (1 - reset) * sum of r(u) * share(u, v)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import distinct_edges, encode_graph
from linkloom.operators.packed import get_packing_threshold
from linkloom.operators.pagerank import (
    RESET,
    RankGraph,
    change_sender,
    rank_graph,
    init_deltas,
    pending_column_name,
)
from linkloom.operators.propagation import STEPS_PER_JOB
from linkloom.runtime.scratch import snapshot, tidy

# Not propagating deltas this small keeps the relative error of every rank within about 3e-8.
EXACT_TOLERANCE = 2e-9


def _solve_ranks(graph: RankGraph, deltas: DataFrame, reset: float) -> DataFrame:
    """Propagate ``deltas``, which must have a row for every vertex, to convergence and return ``(id, rank)``.

    Deltas circulating in closed components decay slowly, but at a constant rate. Each job estimates that
    rate and scales its update to the sum of the geometric series (Aitken's extrapolation).
    Later iterations correct any overshoot, so a poor estimate only slows convergence.
    """
    propagate = change_sender(graph, ["rank"], EXACT_TOLERANCE, reset)
    old_delta = F.col(pending_column_name("rank"))
    new_delta = F.col("after")
    metrics = {
        "largest": F.max(F.abs(new_delta)),
        "fade": F.try_divide(
            F.sum(new_delta * new_delta), F.sum(new_delta * old_delta)
        ),
    }
    worst_case_decay = (1 - reset) ** STEPS_PER_JOB
    # Capping the decay factor below half the fraction a job removes makes the total residual shrink on any graph.
    decay_cap = min(worst_case_decay, 0.4 * (1 - worst_case_decay))

    state = graph.run(deltas)
    deltas = state.df
    while True:
        propagated = propagate(deltas, STEPS_PER_JOB).toDF("id", "gained", "after")
        joined = deltas.join(propagated.hint("shuffle_hash"), "id", "left").fillna(
            0.0, ["gained", "after"]
        )
        previous = state
        state = graph.run(joined, **metrics)
        previous.drop()
        if (state.metrics["largest"] or 0.0) <= EXACT_TOLERANCE:
            return state.df.select(
                "id", (F.col("rank") + F.col("gained")).alias("rank")
            )
        scale = 1 / (1 - min(max(state.metrics["fade"] or 0.0, 0.0), decay_cap))
        extrapolated = {
            "rank": F.col("rank") + scale * F.col("gained"),
            pending_column_name("rank"): old_delta + scale * (new_delta - old_delta),
        }
        deltas = state.df.withColumns(extrapolated).drop("gained", "after")


def _compute_residuals(
    graph: RankGraph, old_ranks: DataFrame, reset: float
) -> DataFrame:
    """Run one PageRank iteration from ``old_ranks``; return the new ranks with the residuals as pending deltas."""
    initial_ranks = graph.run(
        graph.vertices()
        .join(old_ranks, "id", "left")
        .fillna(0.0, "rank")
        .select("id", "rank")
    ).df
    contributions = change_sender(graph, ["rank"], EXACT_TOLERANCE, reset)(
        init_deltas(initial_ranks, rank=F.col("rank")), 1
    )
    joined = initial_ranks.join(
        contributions.selectExpr("id", "rank AS received"), "id", "left"
    ).fillna(0.0, "received")
    new_rank = reset + F.col("received")
    return joined.select(
        "id",
        new_rank.alias("rank"),
        (new_rank - F.col("rank")).alias(pending_column_name("rank")),
    )


@tidy
def _ranks(edges: DataFrame, old_ranks: DataFrame | None, reset: float) -> DataFrame:
    """Solve from scratch or from ``old_ranks``. String ids in large graphs are integer-encoded to allow packing."""

    def solve(arcs: DataFrame, initial_ranks: DataFrame | None) -> DataFrame:
        with rank_graph(arcs) as graph:
            if initial_ranks is None:
                return _solve_ranks(
                    graph, init_deltas(graph.vertices(), rank=reset), reset
                )
            return _solve_ranks(
                graph, _compute_residuals(graph, initial_ranks, reset), reset
            )

    unique_edges = snapshot(distinct_edges(edges))
    if dict(edges.dtypes)[
        "src"
    ] != "string" or unique_edges.rows <= get_packing_threshold(edges.sparkSession):
        return solve(unique_edges.df, old_ranks)
    arcs, index = encode_graph(unique_edges.df)
    encoded_ranks = (
        None
        if old_ranks is None
        else old_ranks.selectExpr("id AS name", "rank").join(index, "name")
    )
    return solve(arcs, encoded_ranks).join(index, "id").selectExpr("name AS id", "rank")


def exact_ranks(edges: DataFrame, reset: float = RESET) -> DataFrame:
    """Return the exact PageRank ``(id, rank)`` computed over the deduplicated edges."""
    return _ranks(edges, None, reset)


def update_ranks(
    edges: DataFrame, old_ranks: DataFrame, reset: float = RESET
) -> DataFrame:
    """Incrementally compute the exact ranks of a changed graph from its previous ranks.

    Only the residuals of the old ranks under the new equation are propagated, so the work starts
    around the changed edges and skips unaffected parts of the graph.
    """
    return _ranks(edges, old_ranks, reset)


def pagerank_probability(edges: DataFrame, reset: float = RESET) -> DataFrame:
    """Return standard PageRank as ``(id, probability)``, with dangling vertices' rank redistributed uniformly.

    Uniform redistribution only scales the solution, so this normalizes the exact ranks to sum to 1.
    """
    ranks = exact_ranks(edges, reset)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(
        "id", (F.col("rank") / F.lit(total or 1.0)).alias("probability")
    )
