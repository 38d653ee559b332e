"""Estimate a page's converged PageRank from its two-hop neighborhood."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.linear import LinearModel, fit
from linkloom.operators.graph import (
    edge_counts,
    repartition_edges_by_range,
    vertex_degrees,
)
from linkloom.operators.pagerank import RESET
from linkloom.operators.skew import salted_join
from linkloom.runtime.scratch import materialize, snapshot, tidy
from linkloom.runtime.session import scaled_parallelism


@tidy
def nearby_link_features(arcs: DataFrame) -> DataFrame:
    """Return ``id`` and features for each vertex, based on its own degrees and those of its in-neighbors."""
    edges = snapshot(
        edge_counts(repartition_edges_by_range(arcs)).sortWithinPartitions("src")
    )
    with scaled_parallelism(arcs.sparkSession, edges.rows):
        degrees = materialize(
            vertex_degrees(edges.df).select("id", "out_arcs", "in_arcs")
        )
    share = F.col("weight") / F.col("out_arcs")
    in_link_stats = (
        salted_join(edges, degrees.withColumnRenamed("id", "src"), ["src"])
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count("*").alias("sources"),
            F.sum(share).alias("share_received"),
            F.sum(share * F.col("in_arcs")).alias("arcs_passed_on"),
            F.sum(share * F.sqrt("in_arcs")).alias("damped_arcs_passed_on"),
            F.sum(F.when(F.col("src") == F.col("dst"), share)).alias("own_share"),
        )
    )
    with scaled_parallelism(arcs.sparkSession, edges.rows):
        raw = materialize(degrees.join(in_link_stats, "id", "left"))
    return raw.select(
        "id",
        *(
            F.log1p(F.coalesce(name, F.lit(0))).alias(name)
            for name in raw.columns
            if name != "id"
        ),
    )


def train_rank_model(features: DataFrame, ranks: DataFrame) -> LinearModel:
    """Regress log rank on the features using ``(id, rank)`` labels. With no labels, predict the minimum rank."""
    feature_cols = [name for name in features.columns if name != "id"]
    model = fit(
        features.join(ranks, "id"),
        feature_cols,
        F.log("rank"),
        "gaussian",
        penalty=1e-4,
    )
    return model or LinearModel(math.log(ranks.agg(F.max("rank")).first()[0] or RESET))


def predict_ranks(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``(id, estimated_rank)``, clamped to at least the rank of a page with no in-links."""
    estimate = F.greatest(F.round(F.exp(model.value()), 9), F.lit(RESET))
    return features.select("id", estimate.alias("estimated_rank"))
