"""Tests that iterative graph algorithms shuffle integer vertex IDs and map their results back to vertex names."""

import itertools

from linkloom.operators.cohesion import core_numbers
from linkloom.operators.communities import find_communities
from tests.helpers import assert_rows, frame, recorded_jobs

CLIQUES = [*itertools.combinations("abcd", 2), *itertools.combinations("xyé", 2)]


def test_core_decomposition_uses_integer_vertex_ids(spark):
    with recorded_jobs() as jobs:
        cores_df = core_numbers(frame(spark, CLIQUES, "src string, dst string"))
    assert_rows(cores_df, zip("abcdxyé", [3, 3, 3, 3, 2, 2, 2]))
    assert {dict(job.arcs.dtypes)["id"] for job in jobs} == {"bigint"}


def test_community_detection_uses_integer_vertex_ids(spark):
    with recorded_jobs() as jobs:
        result = find_communities(frame(spark, CLIQUES, "src string, dst string"))
    assert_rows(result.members, zip("abcdxyé", "aaaaxxx"))
    assert {dict(job.arcs.dtypes)["id"] for job in jobs} == {"bigint"}
