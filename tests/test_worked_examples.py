"""Test reports on small synthetic tables against expected results derived by hand from the report definitions.

Page graph: 1 and 2 link to each other, with 1 -> 2 duplicated; 1 also links to the dangling node 3; 4 has a self-loop;
and 5 links to 1 but has no incoming links. Host graph: a, b and c form a triangle, and c also links to d.
"""

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from linkloom.operators.cohesion import core_numbers
from linkloom.operators.records import parse_wat
from linkloom.plans import hosts, lines, links, ranks, structure
from linkloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.crawls import (
    day,
    make_page_row,
    make_record_row,
    make_records_df,
    make_wat_body,
)
from tests.helpers import arrow_table, assert_rows, frame, recorded_jobs

ARCS = [(1, 2), (1, 2), (2, 1), (1, 3), (4, 4), (5, 1)]
INDEX = [(1, "a.org"), (2, "a.org/x"), (3, "a.org/y"), (5, "b.org/z")]
HOST_EDGES = [("a", "b"), ("b", "a"), ("b", "c"), ("a", "c"), ("c", "d")]
LINK_EVENTS = [(*edge, day(1)) for edge in HOST_EDGES] + [
    ("a", "c", None),
    ("a", "c", None),
    ("d", "d", None),
]
FIXED = brute_force.fixed_iteration_pagerank(ARCS)
CONVERGED = brute_force.converged_pagerank(ARCS)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **table_overrides):
        tables = {
            "page_arcs": ARCS,
            "page_index": INDEX,
            "host_links": LINK_EVENTS,
        } | table_overrides
        for name, schema in SCHEMAS.items():
            pq.write_table(
                arrow_table(tables.get(name, []), schema), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def test_top_pages_breaks_ties_by_id_and_excludes_unranked_pages(run):
    assert FIXED[1] > FIXED[2] == FIXED[3]
    assert_rows(
        run(ranks.top_pages_per_host),
        [("a.org", page, page, name, FIXED[page]) for page, name in INDEX[:3]],
    )


def test_host_rank_share_denominator_includes_unindexed_pages(run):
    host_rank = FIXED[1] + FIXED[2] + FIXED[3]
    expected = [
        ("a.org", 3, 3, host_rank, FIXED[1], host_rank / (host_rank + 1)),
        ("b.org", 1, 0, 0.0, None, 0.0),
    ]
    assert_rows(run(ranks.host_rank_rollup), expected)


def test_lists_top_three_contributors_with_shares_of_all_contributions(run):
    arcs = [(src, dst) for src in range(1, 5) for dst in (src, 9)]
    contribution = brute_force.fixed_iteration_pagerank(arcs, 4)[1] / 2
    expected = [(src, 1, src, contribution, 1.0) for src in range(1, 5)] + [
        (9, src, src, contribution, 0.25) for src in range(1, 4)
    ]
    assert_rows(run(ranks.rank_contributors, page_arcs=arcs), expected)


def test_place_shift_is_null_without_fixed_iteration_rank(run):
    def get_positions(scores):
        return {
            page: position
            for position, page in enumerate(
                sorted(scores, key=lambda page: (-scores[page], page)), 1
            )
        }

    comparison_df = run(ranks.rank_method_comparison)
    fixed_positions = get_positions(FIXED)
    converged_positions = get_positions(CONVERGED)
    expected = [
        (
            page,
            FIXED.get(page),
            CONVERGED[page],
            fixed_positions.get(page),
            converged_positions[page],
        )
        for page in CONVERGED
    ]
    assert_rows(comparison_df.drop("place_shift"), expected)
    expected_shifts = [
        (
            page,
            (
                fixed_positions[page] - converged_positions[page]
                if page in fixed_positions
                else None
            ),
        )
        for page in CONVERGED
    ]
    assert_rows(comparison_df.select("id", "place_shift"), expected_shifts)


def test_damping_sweep_computes_ranks_per_reset_probability(run):
    arc_lines = [f"{src}\t{dst}" for src, dst in ARCS] + ["# 1 5", " 3 1"]
    expected = [
        (p, *rank)
        for p in (5, 15, 30, 50)
        for rank in brute_force.fixed_iteration_pagerank(ARCS, reset=p / 100).items()
    ]
    assert_rows(run(ranks.damping_sweep, arc_lines=enumerate(arc_lines)), expected)


def test_frontier_excludes_pages_fetched_under_any_url_variant(run):
    pages = [
        make_page_row(1, "http://a.org/p", ["/r", "/q", "/s"]),
        make_page_row(2, "https://a.org/s?x", None),
        make_page_row(3, None, None),
    ]
    frontier_df = run(
        ranks.crawl_frontier, wat_pages=pages, crawl_domains=[(0, "a.org")]
    )
    expected = [("a.org/q", 0.1925, 1, 1), ("a.org/r", 0.1925, 1, 2)]
    assert_rows(frontier_df.select("page", "rank", "linking_pages", "place"), expected)


def test_trust_rank_is_seeded_only_from_hosts_labelled_non_spam(run):
    labels = [
        ("c", False, "test"),
        ("a", True, "train"),
        ("b", None, "train"),
        ("absent", False, "train"),
    ]
    rank = brute_force.converged_pagerank(HOST_EDGES)
    trust = {"a": 0.0, "b": 0.0, "c": 0.15, "d": 0.1275}
    expected = [
        (host, rank[host], trust[host], trust[host] / rank[host]) for host in rank
    ]
    assert_rows(run(ranks.host_trust_rank, host_labels=labels), expected)


def test_hubs_and_authorities_match_hits_power_iteration(run):
    vertices, transitions = brute_force.transition_matrix(HOST_EDGES)
    hub = [1.0] * len(vertices)
    for _ in range(10):
        authority = hub @ (transitions > 0)
        hub = (transitions > 0) @ authority
    assert_rows(
        run(ranks.hubs_and_authorities),
        zip(vertices, hub / hub.max(), authority / authority.max()),
    )


def test_link_profiles_count_duplicates_and_exclude_self_loops(run):
    profile_df = run(hosts.host_link_profile).filter("host in ('a', 'c', 'd')")
    expected = [("a", 1, 1, 2, 1, 1.0), ("c", 4, 2, 1, 0, 0.75), ("d", 1, 1, 0, 0, 1.0)]
    assert_rows(profile_df, [(*row, day(1)) for row in expected])


def test_triangles_ignore_direction_and_duplicate_edges(run):
    assert_rows(
        run(hosts.host_triangles),
        [("a", 2, 1, 1.0), ("b", 2, 1, 1.0), ("c", 3, 1, 1 / 3), ("d", 1, 0, 0.0)],
    )


def test_mirrors_require_five_targets_and_80_percent_jaccard_similarity(run):
    targets = {
        "a": range(10),
        "b": range(10),
        "c": range(8),
        "d": range(3, 10),
        "e": range(4),
        "f": range(4),
    }
    link_events = [
        (host, str(dst), None)
        for host, target_ids in targets.items()
        for dst in [*target_ids, host]
    ]
    expected = [("a", "b", 10, 1.0), ("a", "c", 8, 0.8), ("b", "c", 8, 0.8)]
    assert_rows(run(hosts.mirror_hosts, host_links=link_events), expected)


def test_page_graph_summary_and_degree_distribution(run):
    assert_rows(run(structure.graph_summary), [(6, 5, 1, 5, 1, 1, 2, 2)])
    expected = [
        (direction, *row)
        for direction in ("in", "out")
        for row in [(0, 1, 1.0), (1, 3, 0.8), (2, 1, 0.2)]
    ]
    assert_rows(run(structure.degree_distribution), expected)


def test_index_audit_finds_unindexed_unused_and_duplicate_ids(run):
    arc_lines = ["1 1", "1 2", "3 2", "x"]
    index_lines = ["b 2", "a 2", "c 3", " 9", "d  1"]
    tables = {"arc_lines": enumerate(arc_lines), "index_lines": enumerate(index_lines)}
    expected = [
        (1, "unindexed", 2, 0, None),
        (2, "repeated", 2, 2, "a"),
        (9, "unused", 0, 1, ""),
    ]
    assert_rows(run(lines.index_coverage_audit, **tables), expected)


def test_sample_keeps_duplicate_arcs_between_sampled_sites(run):
    # The MD5 hash of "a" starts with 0; the hash of "b" starts with 9.
    sample_df = run(
        structure.sample_indexed_graph, page_index=[(1, "a"), (2, "a/x"), (3, "b/y")]
    )
    assert_rows(sample_df.select("src", "dst", "arc_count"), [(1, 2, 2), (2, 1, 1)])


def test_anchor_texts_are_ordered_by_site_count_not_link_count(run):
    def make_page_with_anchors(page_id, *texts):
        anchors = [
            {"path": "A@/href", "url": "http://t.net/", "text": text} for text in texts
        ]
        return make_page_row(page_id, f"http://s{page_id}.org/", anchors)

    pages = [
        make_page_with_anchors(1, " Good\tSITE ", "spam", "spam", "spam", None, " "),
        make_page_with_anchors(2, "good site", "b", "c", "d", "a"),
    ]
    expected = [
        (1, "good site", 2, 2),
        *((position, text, 1, 1) for position, text in enumerate("abcd", 2)),
    ]
    assert_rows(run(links.anchor_texts_by_host, wat_pages=pages).drop("host"), expected)


@pytest.mark.parametrize(
    "query",
    [
        *(
            ranks.top_pages_per_host,
            ranks.host_rank_rollup,
            ranks.rank_contributors,
            ranks.damping_sweep,
        ),
        *(
            ranks.crawl_frontier,
            ranks.host_trust_rank,
            ranks.hubs_and_authorities,
            ranks.rank_registered_domains,
        ),
        *(
            hosts.host_link_profile,
            hosts.host_triangles,
            hosts.mirror_hosts,
            structure.degree_distribution,
        ),
        *(
            structure.sample_indexed_graph,
            lines.index_coverage_audit,
            links.anchor_texts_by_host,
        ),
        *(links.backlink_history, links.domain_list_coverage),
    ],
)
def test_empty_input_returns_no_rows(run, query):
    assert run(query, page_arcs=[], page_index=[], host_links=[]).isEmpty()


def test_core_numbers_job_count_is_bounded_on_long_chain(spark):
    edges = (
        [(i, i + 1) for i in range(2_000)]
        + list(combinations(range(-3, 1), 2))
        + [(5_000, 5_050)]
    )
    edges += [(i, i + 1) for i in range(5_000, 5_050)]
    with recorded_jobs() as jobs:
        cores_df = core_numbers(frame(spark, edges))
    assert_rows(
        cores_df,
        [
            (vertex, 3 if vertex <= 0 else 1 if vertex <= 2_000 else 2)
            for vertex in brute_force.vertex_set(edges)
        ],
    )
    assert len(jobs) <= 11


def test_parses_large_and_deeply_nested_json(spark):
    base_body = make_wat_body("http://a.org/", ["/b"])
    extra_values = [b"[" * 1_100 + b"]" * 1_100, b"9" * 2_000]
    bodies = [b'{"x": %b, %b' % (value, base_body[1:]) for value in extra_values]
    bodies.append(make_wat_body("http://a.org/", ["data:" + "x" * 21_000_000]))
    parsed_df = parse_wat(
        make_records_df(
            spark, *(make_record_row(i, body) for i, body in enumerate(bodies))
        )
    )
    assert_rows(parsed_df.selectExpr("status", "size(links)"), [("ok", 1)] * 3)
