"""Link spam detection: classify hosts from graph features and group suspected spam hosts into link farms.

``verdicts`` always holds the labels as ``(id, is_spam)`` rows, at most one per host.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.learning.linear import LinearModel, fit
from linkloom.operators.communities import find_communities
from linkloom.operators.graph import (
    to_bidirectional_edges,
    out_degrees,
    reverse_edges,
    simple_edges,
    vertices,
)
from linkloom.operators.ordering import first_per_group
from linkloom.operators.skew import attach_ends, salted_join
from linkloom.runtime.scratch import materialize, snapshot, tidy


def _spam_log_odds(spam_count: Column, ham_count: Column) -> Column:
    return F.log((spam_count + 0.5) / (ham_count + 0.5))


def build_spam_features(links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``id`` and numeric features for each host: link statistics and labels one and two hops away.

    A host's own label is excluded from its features to avoid label leakage.
    """
    is_spam = F.coalesce("is_spam", F.lit(False)).cast("int")
    is_ham = F.coalesce(~F.col("is_spam"), F.lit(False)).cast("int")
    hosts = (
        vertices(links)
        .join(verdicts, "id", "left")
        .select("id", is_spam.alias("spam"), is_ham.alias("honest"))
    )
    hosts = materialize(hosts)
    edges = to_bidirectional_edges(simple_edges(links)).groupBy("src", "dst")
    edges = snapshot(
        edges.agg(
            F.max("forward").alias("is_target"), (~F.min("forward")).alias("is_source")
        )
    )
    edges = snapshot(attach_ends(edges, hosts))

    is_target = F.col("is_target")
    is_source = F.col("is_source")
    neighbor_stats = edges.df.groupBy(F.col("src").alias("dst")).agg(
        F.count("*").alias("next_neighbors"),
        F.avg((is_target & is_source).cast("int")).alias("next_mutual"),
        F.sum("dst_spam").alias("next_spam"),
        F.sum("dst_honest").alias("next_honest"),
    )
    one_hop_spam = F.col("dst_spam")
    one_hop_ham = F.col("dst_honest")
    # Two-hop label counts exclude the host's own label and are normalized by degree so no single hub dominates.
    two_hop_spam = (F.col("next_spam") - F.col("src_spam")) / F.col("next_neighbors")
    two_hop_ham = (F.col("next_honest") - F.col("src_honest")) / F.col("next_neighbors")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    feature_exprs = {
        "sources": F.log1p(F.count_if(is_source)),
        "targets": F.log1p(F.count_if(is_target)),
        "mutual_share": F.avg((is_target & is_source).cast("int")),
        "neighbor_size": F.avg(F.log("next_neighbors")),
        "neighbor_mutual_share": F.avg("next_mutual"),
        "source_odds": _spam_log_odds(
            sum_if(one_hop_spam, is_source), sum_if(one_hop_ham, is_source)
        ),
        "target_odds": _spam_log_odds(
            sum_if(one_hop_spam, is_target), sum_if(one_hop_ham, is_target)
        ),
        "far_source_odds": _spam_log_odds(
            sum_if(two_hop_spam, is_source), sum_if(two_hop_ham, is_source)
        ),
        "far_target_odds": _spam_log_odds(
            sum_if(two_hop_spam, is_target), sum_if(two_hop_ham, is_target)
        ),
    }
    host_features = salted_join(edges, neighbor_stats, ["dst"]).groupBy(
        F.col("src").alias("id")
    )
    host_features = host_features.agg(
        *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return materialize(
        hosts.select("id")
        .join(host_features, "id", "left")
        .fillna(0.0, list(feature_exprs))
    )


def train_spam_model(features: DataFrame, verdicts: DataFrame) -> LinearModel:
    """Fit a logistic regression on the labelled hosts, or return a constant model if either class is missing."""
    examples = features.join(verdicts.dropna(subset="is_spam"), "id")
    feature_cols = [name for name in features.columns if name != "id"]
    return (
        fit(examples, feature_cols, F.col("is_spam"), "binomial", penalty=0.05)
        or LinearModel()
    )


def predict_spam_scores(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``(id, spam_score)`` with scores between 0 and 1."""
    return features.select("id", F.round(model.probability(), 9).alias("spam_score"))


def area_under_roc(scores: DataFrame, verdicts: DataFrame) -> float | None:
    """Return the ROC AUC over the labelled hosts, or None if either class is missing."""
    joined = scores.join(verdicts.dropna(subset="is_spam"), "id")
    examples = snapshot(
        joined.select("spam_score", F.col("is_spam").cast("double")),
        varies=F.stddev_pop("is_spam") > 0,
    )
    if not examples.metrics["varies"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="spam_score", labelCol="is_spam", numBins=0
    )
    return evaluator.evaluate(examples.df)


@tidy
def link_farms(
    links: DataFrame, verdicts: DataFrame, least_score: float = 0.5
) -> DataFrame:
    """Return one row per link farm member, with the farm's ``target``, size and number of ``boosters``.

    Suspects are hosts labelled as spam, plus unlabelled hosts scoring above ``least_score``. A farm is a
    community of suspects. Its target, which need not be a member, is the host that maximizes the number
    of members linking to it multiplied by their share of its in-degree.
    """
    features = build_spam_features(links, verdicts)
    scored = predict_spam_scores(features, train_spam_model(features, verdicts)).join(
        verdicts, "id", "left"
    )
    suspects = materialize(
        scored.filter(F.coalesce("is_spam", F.col("spam_score") > least_score)).drop(
            "is_spam"
        )
    )
    edges = snapshot(simple_edges(links))
    members = snapshot(
        find_communities(attach_ends(edges, suspects.select("id"))).members.toDF(
            "id", "farm"
        )
    )

    booster_counts = salted_join(
        edges, members.df.toDF("src", "farm"), ["src"]
    ).groupBy("farm", F.col("dst").alias("target"))
    booster_counts = snapshot(booster_counts.agg(F.count("*").alias("boosters")))
    in_degrees = out_degrees(reverse_edges(edges.df)).toDF("target", "sources")
    candidates = salted_join(booster_counts, in_degrees, ["target"]).withColumn(
        "boosted_share", F.col("boosters") / F.col("sources")
    )
    targets = first_per_group(
        candidates,
        ["farm"],
        [(F.col("boosters") * F.col("boosted_share")).desc(), "target"],
    )
    farms = targets.join(
        members.df.groupBy("farm").agg(F.count("*").alias("farm_size")), "farm"
    )
    enriched_members = salted_join(members, farms, ["farm"]).join(suspects, "id")
    return enriched_members.select(
        "farm", "id", "spam_score", "target", "farm_size", "boosters", "boosted_share"
    )
