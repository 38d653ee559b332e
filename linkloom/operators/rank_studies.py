"""Ranking diagnostics: rank attribution, convergence and comparisons between methods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.dates import utc_month
from linkloom.operators.graph import distinct_edges
from linkloom.operators.ordering import rank_order, top_per_group, with_rank_positions
from linkloom.operators.pagerank import (
    ITERATIONS,
    RESET,
    compute_contributions,
    init_ranks,
    iterate_ranks,
    pagerank_converged,
    pagerank_fixed,
    rank_step,
)
from linkloom.operators.propagation import pinned_graph

TIER_PERMILLES = (100, 250, 500, 750, 900, 990, 999)


def rank_contributors(
    edges: DataFrame, k: int = 3, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the top ``k`` contributors to each ``dst`` in the last iteration, with their ``share``."""
    with pinned_graph(distinct_edges(edges)) as graph:
        previous_ranks = iterate_ranks(graph, iterations - 1, {"rank": RESET})
        contributions = graph.run(compute_contributions(graph, previous_ranks)).df
    totals = contributions.groupBy("dst").agg(F.sum("contribution").alias("received"))
    top_contributors = top_per_group(
        contributions, ["dst"], rank_order("src", "contribution"), k
    )
    share = (F.col("contribution") / F.col("received")).alias("share")
    return top_contributors.join(totals, "dst").select(
        "dst", "place", "src", "contribution", share
    )


def iteration_trace(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ranked and dropped vertex counts, total rank and maximum change per iteration (0 is the initial state)."""
    with pinned_graph(distinct_edges(edges)) as graph:
        states = [graph.run(init_ranks(graph)).df]
        for _ in range(iterations):
            states.append(graph.run(rank_step(graph, states[-1], {"rank": RESET})).df)
    history = reduce(
        DataFrame.union,
        (ranks.withColumn("iteration", F.lit(i)) for i, ranks in enumerate(states)),
    )

    # A vertex that loses its rank never regains one, so its rows are consecutive.
    change = F.abs(
        F.col("rank")
        - F.lag("rank").over(Window.partitionBy("id").orderBy("iteration"))
    )
    is_last = (
        F.lead("rank").over(Window.partitionBy("id").orderBy("iteration")).isNull()
    )
    rank_event = F.struct("iteration", "rank", "change", F.lit(False).alias("dropped"))
    drop_event = F.struct(
        (F.col("iteration") + 1).alias("iteration"),
        *(F.lit(None).cast("double").alias(name) for name in ("rank", "change")),
        F.lit(True).alias("dropped"),
    )
    changes = history.withColumns(
        {"change": change, "drops_out": is_last & (F.col("iteration") < iterations)}
    )
    events = changes.select(
        F.inline(
            F.when(F.col("drops_out"), F.array(rank_event, drop_event)).otherwise(
                F.array(rank_event)
            )
        )
    )
    all_iterations = edges.sparkSession.range(iterations + 1).select(
        F.col("id").cast("int").alias("iteration")
    )
    return (
        events.unionByName(all_iterations, allowMissingColumns=True)
        .groupBy("iteration")
        .agg(
            F.count("rank").alias("ranked"),
            F.count_if("dropped").alias("dropped"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
            F.max("change").alias("max_change"),
        )
    )


def compare_methods(arcs: DataFrame) -> DataFrame:
    """Return each vertex's rank and position under both methods, and ``place_shift`` (fixed minus converged)."""
    fixed = with_rank_positions(pagerank_fixed(arcs)).toDF(
        "id", "fixed_rank", "fixed_place"
    )
    converged = with_rank_positions(pagerank_converged(arcs)).toDF(
        "id", "converged_rank", "converged_place"
    )
    shift = F.col("fixed_place") - F.col("converged_place")
    return converged.join(fixed, "id", "left").withColumn("place_shift", shift)


def damping_sweep(
    edges: DataFrame, reset_percents: Sequence[int], iterations: int = ITERATIONS
) -> DataFrame:
    """Compute fixed-iteration ranks for several reset probabilities in one pass over the edges."""
    rank_cols = {percent: f"rank_{percent}" for percent in reset_percents}
    with pinned_graph(distinct_edges(edges)) as graph:
        ranks = iterate_ranks(
            graph,
            iterations,
            {name: percent / 100 for percent, name in rank_cols.items()},
        )
    rank_by_percent = F.map_from_arrays(
        F.lit(list(rank_cols)), F.array(*rank_cols.values())
    )
    return ranks.select("id", F.explode(rank_by_percent).alias("reset_percent", "rank"))


def rank_quantiles(
    ranks: DataFrame, permilles: Sequence[int] = TIER_PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``rank`` at each ``permille`` with a mergeable sketch, accurate to ``1 / accuracy`` of the rows."""
    quantiles = F.percentile_approx(
        "rank", [permille / 1000 for permille in permilles], accuracy
    )
    summary = ranks.agg(quantiles.alias("values"), F.count("*").alias("ranked"))
    rank_by_permille = F.map_from_arrays(F.lit(list(permilles)), "values")
    return summary.select(
        F.explode(rank_by_permille).alias("permille", "rank"), "ranked"
    )


def rank_history(links: DataFrame) -> DataFrame:
    """Return each vertex's converged rank, position and ``places_gained`` per UTC month of ``seen_at``."""
    dated_links = links.filter(F.col("seen_at").isNotNull()).withColumn(
        "month_start", utc_month(F.col("seen_at"))
    )
    keys = ["month_start"]
    ranks = with_rank_positions(
        pagerank_converged(distinct_edges(dated_links, keys), by=keys), by=keys
    )
    window = Window.partitionBy("id").orderBy("month_start")
    has_previous_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return ranks.withColumn(
        "places_gained",
        F.when(has_previous_month, F.lag("place").over(window) - F.col("place")),
    )
