"""Tests that packed mode, forced on small graphs, matches the reference neighborhoods without sending sketch rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkloom.operators import rank_tasks
from tests import brute_force
from tests.helpers import frame


def _exact_harmonic_centralities(edges) -> dict:
    sizes = brute_force.ball_sizes(edges)
    return {
        v: float(sum((sizes[d][v] - sizes[d - 1][v]) / d for d in range(1, len(sizes))))
        for v in sizes[0]
    }


def _make_web_graph() -> list[tuple[int, int]]:
    rng = random.Random(0)
    return [(rng.randrange(900), rng.randrange(800)) for _ in range(3_000)] + [
        (i, 5) for i in range(400)
    ]


def test_boundary_source_without_in_links_is_sent_to_both_blocks():
    (batch,) = rank_tasks.deal_arcs(
        [pa.record_batch({"src": [5], "dst": [9], "draw": [1]})], np.array([5])
    )
    ids = {
        row["block"]: [*rank_tasks.unpack(row["data"])[0]]
        for row in batch.to_pylist()
        if row["sender"] == 0
    }
    assert ids == {0: [5], 1: [5, 9]}
