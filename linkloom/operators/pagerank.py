"""Two PageRank variants, which give different results by design.

=================  =======================================  =====================================
                   :func:`pagerank_fixed`                   :func:`pagerank_converged`
=================  =======================================  =====================================
duplicate edges    are deduplicated                         act as weights
initial rank       1 on every source                        ``reset`` on every vertex
no in-links        the vertex is dropped from the result    the vertex keeps ``reset``
termination        after a fixed number of iterations       when no delta exceeds the tolerance
=================  =======================================  =====================================

In both, self-loops count and the rank of dangling vertices is not redistributed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import distinct_edges, edge_counts, vertices
from linkloom.operators.ordering import number_rows
from linkloom.operators.packed import PackedGraph, should_pack, packed_graph, store_arcs
from linkloom.operators.propagation import (
    STEPS_PER_JOB,
    PinnedGraph,
    get_arcs_per_task,
    is_state_message,
    pinned_graph,
    apply_repeatedly,
)
from linkloom.operators.skew import attach_ends, salted_join
from linkloom.runtime.scratch import Snapshot, snapshot, tidy

RankGraph = PinnedGraph | PackedGraph

RESET = 0.15
TOLERANCE = 0.0001
ITERATIONS = 5

# Copying the active arcs into a subgraph is worthwhile once the number of sources shrinks by this factor.
_SUBGRAPH_SHRINK_FACTOR = 6


def validate_parameters(reset: float = RESET, tolerance: float = TOLERANCE) -> None:
    """Raise ``ValueError`` for parameters that would give meaningless ranks or prevent convergence."""
    if not 0 < reset < 1:
        raise ValueError(f"reset must lie between 0 and 1, not {reset}")
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")


def init_ranks(graph: PinnedGraph, columns: Sequence[str] = ("rank",)) -> DataFrame:
    """Assign an initial rank of 1 to every vertex with an out-link."""
    return (
        graph.arcs.select(*graph.by, "id")
        .distinct()
        .withColumns(dict.fromkeys(columns, F.lit(1.0)))
    )


def compute_contributions(graph: PinnedGraph, ranks: DataFrame) -> DataFrame:
    """Return ``(src, dst, contribution)`` for each outgoing edge of a ranked vertex."""
    contribution = (F.col("rank") * F.col("share")).alias("contribution")
    return graph.send(ranks).select(
        *graph.by, F.col("id").alias("src"), "dst", contribution
    )


def rank_step(
    graph: PinnedGraph, ranks: DataFrame, resets: Mapping[str, float]
) -> DataFrame:
    """Run one iteration on each rank column named in ``resets``, using that column's reset probability."""
    updated = [
        (p + (1 - p) * F.sum(F.col(name) * F.col("share"))).alias(name)
        for name, p in resets.items()
    ]
    return graph.receive(graph.send(ranks)).agg(*updated)


def iterate_ranks(
    graph: PinnedGraph, iterations: int, resets: Mapping[str, float]
) -> DataFrame:
    """Apply ``iterations`` updates to the initial ranks and return the materialized result."""
    for reset in resets.values():
        validate_parameters(reset)
    return graph.iterate(
        init_ranks(graph, list(resets)),
        partial(rank_step, graph, resets=resets),
        iterations,
    )


def pagerank_fixed(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``(*by, id, rank)`` for the vertices reachable by a walk of exactly ``iterations`` edges."""
    validate_parameters(reset)
    with ExitStack() as cleanup:
        if iterations > 0 and not by and dict(edges.dtypes)["src"] == "bigint":
            stored_arcs = store_arcs(edges)
            cleanup.callback(stored_arcs.drop)
            if should_pack(stored_arcs):
                return cleanup.enter_context(
                    packed_graph(stored_arcs, repeats=False)
                ).iterate_ranks(iterations, reset)
            edges = stored_arcs.df
        graph = cleanup.enter_context(pinned_graph(distinct_edges(edges, by), by))
        return iterate_ranks(graph, iterations, {"rank": reset})


def pending_column_name(score: str) -> str:
    """Return the name of the delta column holding the part of ``score`` that has not been propagated yet."""
    return f"unsent_{score}"


def arc_factor_column_name(score: str) -> str:
    """Return the name of the optional arc column that scales the ``score`` contributions sent along each arc."""
    return f"arriving_{score}"


def _get_score_columns(deltas: DataFrame) -> list[str]:
    return [
        name for name in deltas.columns if pending_column_name(name) in deltas.columns
    ]


def init_deltas(seeds: DataFrame, **initial_values: Column | float) -> DataFrame:
    """Return the deltas that give each row of ``seeds`` the initial value of each named score."""
    columns = {
        name: F.lit(value)
        for score, value in initial_values.items()
        for name in (score, pending_column_name(score))
    }
    return seeds.withColumns(columns)


def _max_pending_delta(scores: Sequence[str]) -> Column:
    return F.greatest(
        F.lit(0.0), *(F.abs(pending_column_name(score)) for score in scores)
    )


@contextmanager
def rank_graph(arcs: DataFrame) -> Iterator[RankGraph]:
    """Cache a graph for delta propagation, packing it if it is large and numeric. Duplicate arcs act as weights."""
    with ExitStack() as cleanup:
        stored_arcs = store_arcs(arcs)
        cleanup.callback(stored_arcs.drop)
        if should_pack(stored_arcs):
            yield cleanup.enter_context(packed_graph(stored_arcs))
        else:
            yield cleanup.enter_context(
                pinned_graph(edge_counts(stored_arcs.df), memory=True)
            )


def change_sender(
    graph: RankGraph, scores: Sequence[str], tolerance: float, reset: float
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that propagates deltas for a given number of steps and returns the resulting deltas.

    A DataFrame of deltas has ``(*by, id)`` and the ``scores``, each with its :func:`pending_column_name` column.
    Scores are propagated together but do not affect each other. Only deltas above ``tolerance`` are sent, and
    only the vertices they reach have a row, so shuffles shrink as the ranks converge.
    """
    validate_parameters(reset, tolerance)
    exceeds_tolerance = _max_pending_delta(scores) > tolerance
    if isinstance(graph, PackedGraph):
        pending_cols = [
            F.col(pending_column_name(score)).cast("double") for score in scores
        ]
        names = [
            name for score in scores for name in (score, pending_column_name(score))
        ]
        send = partial(
            graph.send_on, tolerance=tolerance, damping=1 - reset, names=names
        )
        return lambda deltas, steps: send(
            deltas.filter(exceeds_tolerance).select("id", *pending_cols), steps
        )

    aggregations = []
    for score in scores:
        delta = F.col(pending_column_name(score))
        contribution = F.when(
            F.abs(delta) > tolerance, (1 - reset) * delta * F.col("share")
        )
        if arc_factor_column_name(score) in graph.arcs.columns:
            contribution *= F.col(arc_factor_column_name(score))
        gain = F.when(is_state_message(), F.col(score)).otherwise(contribution)
        aggregations += [
            F.sum(gain).alias(score),
            F.sum(contribution).alias(pending_column_name(score)),
        ]
    should_send = is_state_message() | exceeds_tolerance

    def step(state: DataFrame) -> DataFrame:
        return graph.receive(graph.send(state).filter(should_send)).agg(*aggregations)

    def propagate(deltas: DataFrame, steps: int) -> DataFrame:
        return apply_repeatedly(
            step,
            deltas.filter(exceeds_tolerance).withColumns(
                dict.fromkeys(scores, F.lit(0.0))
            ),
            steps,
        )

    return propagate


@dataclass(frozen=True)
class _ActiveSubgraph:
    """A subgraph containing only the out-links of the vertices in ``members``."""

    graph: PinnedGraph
    members: DataFrame

    def run(
        self, steps: DataFrame, may_have_sent: Column, **metrics: Column
    ) -> Snapshot | None:
        """Execute ``steps``; return None if a non-member may have had to send, which invalidates the result."""
        flagged = steps.join(
            self.members.withColumn("_member", F.lit(True)),
            self.members.columns,
            "left",
        )
        result = self.graph.run(
            flagged,
            strays=F.count_if(may_have_sent & F.col("_member").isNull()),
            **metrics,
        )
        if not result.metrics["strays"]:
            return replace(result, df=result.df.drop("_member"))
        result.drop()
        return None


def propagate_deltas(
    graph: RankGraph,
    deltas: DataFrame,
    tolerance: float,
    reset: float = RESET,
    max_steps: float = math.inf,
    stop_below: float = 0.0,
) -> Iterator[tuple[int, Snapshot]]:
    """Propagate positive deltas until none exceeds ``max(tolerance, stop_below)`` or ``max_steps`` is reached.

    After each job, yields the number of completed steps and a snapshot of only that job's deltas. Its
    ``largest`` metric is the maximum pending delta.

    Once few vertices of a pinned graph are active, jobs run on a subgraph of only their arcs. If deltas
    spread beyond that subgraph, the job is rerun on the full graph, so results are the same either way.
    """
    scores = _get_score_columns(deltas)
    stop_threshold = max(tolerance, stop_below)
    max_gain = F.greatest(F.lit(0.0), *scores)
    max_pending = _max_pending_delta(scores)
    is_active = (max_pending > 0) | (max_gain > STEPS_PER_JOB * tolerance)
    metrics = {
        "largest": F.coalesce(F.max(max_pending), F.lit(0.0)),
        "taking_part": F.count_if(is_active),
    }
    make_sender = partial(
        change_sender, scores=scores, tolerance=tolerance, reset=reset
    )
    completed_steps = 0
    estimated_steps = STEPS_PER_JOB
    subgraph = None
    fallback_count = 0
    with ExitStack() as cleanup:
        while completed_steps < max_steps:
            steps = int(
                min(STEPS_PER_JOB, estimated_steps, max_steps - completed_steps)
            )
            result = subgraph and subgraph.run(
                make_sender(subgraph.graph)(deltas, steps),
                max_gain > tolerance,
                **metrics,
            )
            if not result:
                subgraph, fallback_count = None, fallback_count + bool(subgraph)
                result = graph.run(make_sender(graph)(deltas, steps), **metrics)
            completed_steps += steps
            yield completed_steps, result
            if result.metrics["largest"] <= stop_threshold:
                return
            # Deltas decay by the damping factor, which gives an estimate of the remaining steps.
            deltas, estimated_steps = (
                result.df,
                math.ceil(
                    math.log(stop_threshold / result.metrics["largest"], 1 - reset)
                )
                + 1,
            )
            if isinstance(graph, PackedGraph):
                continue
            current_graph = subgraph.graph if subgraph else graph
            should_shrink = (
                result.metrics["taking_part"]
                * _SUBGRAPH_SHRINK_FACTOR ** (1 + fallback_count)
                <= current_graph.sources
            )
            if should_shrink and current_graph.partitions > 2:
                active_vertices = deltas.filter(is_active).select(*graph.by, "id")
                edges = current_graph.run(current_graph.edges_from(active_vertices))
                subgraph = _ActiveSubgraph(
                    cleanup.enter_context(
                        pinned_graph(edges.df, graph.by, memory=True)
                    ),
                    active_vertices,
                )
                edges.drop()


def sum_deltas(delta_dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Sum DataFrames of deltas into total scores per vertex."""
    combined = reduce(DataFrame.unionByName, delta_dfs)
    return combined.groupBy(*by, "id").agg(
        *(F.sum(score).alias(score) for score in _get_score_columns(combined))
    )


def run_until_converged(
    graph: RankGraph,
    initial_deltas: DataFrame,
    tolerance: float = TOLERANCE,
    reset: float = RESET,
) -> DataFrame:
    """Propagate to convergence and materialize the scores. The graph must be packed, or pinned with ``memory``."""
    job_results = [
        result
        for _, result in propagate_deltas(graph, initial_deltas, tolerance, reset)
    ]
    ranks = graph.run(
        sum_deltas([initial_deltas, *(result.df for result in job_results)], graph.by)
    ).df
    for result in job_results:
        result.drop()
    return ranks


@tidy
def pagerank_converged(
    arcs: DataFrame,
    tolerance: float = TOLERANCE,
    reset: float = RESET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``(*by, id, rank)`` for every vertex. Deltas too small to propagate remain in the vertex's rank.

    Large graphs with string ids get numeric ids in sorted order first, so iterations shuffle numbers, not URLs.
    """

    def compute_ranks(weighted_edges: DataFrame) -> DataFrame:
        with pinned_graph(weighted_edges, by, memory=True) as graph:
            return run_until_converged(
                graph, init_deltas(graph.vertices(), rank=reset), tolerance, reset
            )

    validate_parameters(reset, tolerance)
    if dict(arcs.dtypes)["src"] != "string":
        with (
            pinned_graph(edge_counts(arcs, by=by), by, memory=True)
            if by
            else rank_graph(arcs)
        ) as graph:
            return run_until_converged(
                graph, init_deltas(graph.vertices(), rank=reset), tolerance, reset
            )
    string_edges = snapshot(edge_counts(arcs, by=by))
    if string_edges.rows <= get_arcs_per_task(arcs.sparkSession):
        return compute_ranks(string_edges.df)
    id_mapping = number_rows(vertices(string_edges.df), ["id"], "number")
    numeric_edges = attach_ends(string_edges, id_mapping).selectExpr(
        *by, "src_number AS src", "dst_number AS dst", "weight"
    )
    ranks = compute_ranks(numeric_edges).withColumnRenamed("id", "number")
    return salted_join(ranks, id_mapping, ["number"]).select(*by, "id", "rank")


def with_normalized_rank(ranks: DataFrame) -> DataFrame:
    """Add ``normalized_rank``: the ranks rescaled to an average of 1."""
    mean = ranks.agg(F.avg("rank")).first()[0]
    return ranks.withColumn("normalized_rank", F.col("rank") / F.lit(mean or 1.0))


def label_ranks(ranks: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(name, rank)`` for each index entry that has a rank, preserving duplicate entries."""
    return salted_join(index, ranks, ["id"]).select("name", "rank")
