"""Tests that evaluate the trained models on held-out data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkloom.learning import embeddings, rank_estimate, spam
from linkloom.plans import hosts_sql
from tests import brute_force
from tests.helpers import assert_rows, frame, collect_rows

STRING_EDGE_SCHEMA = "src string, dst string"


def _make_link_farm_graph() -> tuple[list, list]:
    """Build a synthetic graph of legitimate sites and two link farms, with spam labels for every second host."""
    rng = random.Random(3)
    legitimate_hosts = [f"site{i:02}" for i in range(40)]
    edges = [
        (src, dst)
        for src in legitimate_hosts
        for dst in ["portal", *rng.sample(legitimate_hosts, 4)]
    ] + [("alone", "alone")]
    labels = [(host, False) for host in legitimate_hosts[::2]] + [
        ("site01", None),
        ("unlinked", True),
    ]
    for farm in "ab":
        members = [f"{farm}{i}" for i in range(8)]
        edges += [
            *itertools.combinations(members, 2),
            *itertools.product(members, ["portal", f"shop-{farm}"]),
        ]
        labels += [(host, True) for host in members[::2]]
    return edges, labels


def test_detects_synthetic_link_farms_and_their_targets(spark):
    edges, labels = _make_link_farm_graph()
    farms_df = spam.link_farms(
        frame(spark, edges, STRING_EDGE_SCHEMA),
        frame(spark, labels, "id string, is_spam boolean"),
    )
    boosters_df = farms_df.filter("id != target").select("id", "target")
    assert_rows(
        boosters_df, [(f"{farm}{i}", f"shop-{farm}") for farm in "ab" for i in range(8)]
    )


def test_link_features_are_materialized_for_training_and_inference(spark, capsys):
    features_df = rank_estimate.nearby_link_features(
        frame(spark, [(1, 2), (1, 2), (2, 3)])
    )
    features_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows(
        features_df.select("id", F.expm1("arcs_passed_on")),
        [(1, 0.0), (2, 0.0), (3, 2.0)],
    )


def test_embeddings_distinguish_held_out_links_from_random_pairs(spark, duck):
    rng = random.Random(0)
    pairs = sorted(
        {tuple(sorted(edge)) for edge in duck.sql(hosts_sql.HOST_EDGES).fetchall()}
    )
    rng.shuffle(pairs)
    test_edges = pairs[: len(pairs) // 10]
    train_edges = pairs[len(pairs) // 10 :]
    vectors = dict(
        collect_rows(
            embeddings.embed_vertices(
                frame(spark, [*train_edges, ("alone", "alone")], STRING_EDGE_SCHEMA)
            )
        )
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    hosts = sorted(vectors)
    positive_scores = [
        np.dot(vectors[a], vectors[b])
        for a, b in test_edges
        if a in vectors and b in vectors
    ]
    negative_scores = [
        np.dot(*(vectors[host] for host in rng.sample(hosts, 2)))
        for _ in positive_scores
    ]
    assert brute_force.area_under_roc(positive_scores, negative_scores) >= 0.8
