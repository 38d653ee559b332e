"""Tests for physical plan properties that affect performance at scale."""

import re
from functools import partial
from unittest.mock import patch

import pytest

from linkloom.operators.graph import distinct_edges
from linkloom.operators.ordering import number_rows
from linkloom.operators.pagerank import init_ranks, rank_step
from linkloom.operators.propagation import pinned_graph, apply_repeatedly
from linkloom.operators.records import parse_wat
from linkloom.operators.skew import HOT_KEY_ROWS
from linkloom.plans import hosts, lines, links, structure
from linkloom.runtime.session import sql_settings
from linkloom.sources.tables import read_table
from tests.helpers import frame, random_graph


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with sql_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 1_000}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (lines.read_edge_lines, 0),
        (lines.read_arc_lines, 0),
        (links.html_page_links, 0),
        (links.resolve_links, 0),
        (links.page_link_outcomes, 0),
        (links.domain_page_graphs, 1),
        (links.page_graph_skip_bad_links, 1),
        (links.host_edge_counts, 1),
        (hosts.host_link_profile, 2),
        (structure.vertex_degrees, 2),
    ],
)
def test_scans_run_in_jvm_and_shuffle_only_for_aggregation(
    spark, data_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Join|Cartesian|SinglePartition", plan)


def test_edge_queries_prune_link_text_from_read_schema(spark, data_dir, plan_of):
    expected_schema = "ReadSchema: struct<page_url:string,links:array<struct<path:string,url:string>>>"
    assert expected_schema in plan_of(links.host_edge_counts(spark, data_dir))
    assert expected_schema in plan_of(links.domain_page_graphs(spark, data_dir))


def test_filters_do_not_duplicate_json_parsing(spark, data_dir, plan_of):
    valid_records = parse_wat(read_table(spark, data_dir, "wat_records")).filter(
        "status = 'ok' AND size(links) > 0"
    )
    assert plan_of(valid_records).count("from_json") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(links.anchor_texts_by_host(spark, data_dir)),
    )


@pytest.mark.parametrize(
    ("hot_key_rows", "shuffles"), [(1_000, 1), (1, 2)], ids=["hashed", "in ranges"]
)
def test_rank_step_does_not_shuffle_arcs(spark, hot_key_rows, shuffles):
    sc, stage_counts = spark.sparkContext, []
    edges = distinct_edges(frame(spark, random_graph(1)))
    with sql_settings(spark, {HOT_KEY_ROWS: hot_key_rows}), pinned_graph(
        edges
    ) as graph:
        initial_ranks = graph.run(init_ranks(graph)).df
        for steps in (1, 4):
            job_group = f"{shuffles} shuffles, {steps} steps"
            sc.setLocalProperty("spark.jobGroup.id", job_group)
            graph.run(
                apply_repeatedly(
                    partial(rank_step, graph, resets={"rank": 0.15}),
                    initial_ranks,
                    steps,
                )
            )
            sc.setLocalProperty("spark.jobGroup.id", None)
            [job_id] = sc.statusTracker().getJobIdsForGroup(job_group)
            stage_counts.append(len(sc.statusTracker().getJobInfo(job_id).stageIds))
    assert stage_counts[1] - stage_counts[0] == 3 * shuffles


def test_number_rows_by_group_shuffles_once(spark, plan_of):
    with patch("linkloom.operators.ordering.materialize", lambda df: df):
        plan = plan_of(
            number_rows(frame(spark, random_graph(1)), ["dst"], "place", by=["src"])
        )
    assert plan.count("Exchange") == 1 and "Join" not in plan
