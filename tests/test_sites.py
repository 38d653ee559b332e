"""Tests for site-level reports on small synthetic graphs."""

from pyspark.sql import functions as F

from linkloom.functions.urls import canonicalize_page_name
from linkloom.operators import host_links, sites
from linkloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.crawls import make_page_row, make_pages_df
from tests.helpers import assert_rows, frame

# Page 9 is missing from the index, page 5 has no arcs, and page 4 is a dangling vertex.
ARCS = [(1, 2), (1, 2), (1, 4), (2, 2), (2, 9), (9, 3), (3, 3)]
INDEX = [
    (1, "a.org"),
    (2, "a.org/x"),
    (3, "a.org/y"),
    (4, "b.org/z"),
    (5, "b.org/unlinked"),
]


def _make_graph_dfs(spark):
    return frame(spark, ARCS), frame(spark, INDEX, SCHEMAS["page_index"])


def test_rank_balance_splits_host_rank_into_retained_exported_and_lost(spark):
    rank = brute_force.converged_pagerank(ARCS)
    expected = [
        (
            "a.org",
            rank[1] * 2 / 3 + rank[2] / 2 + rank[3],
            rank[1] / 3 + rank[2] / 2,
            0.0,
            rank[9],
        ),
        ("b.org", 0.0, 0.0, rank[4], rank[1] / 3),
    ]
    assert_rows(sites.rank_balance(*_make_graph_dfs(spark)), expected)


def test_pages_with_only_external_in_links_or_self_loops_are_orphans(
    spark, as_if_large
):
    expected = [
        (3, "a.org/y", "a.org", 1),
        (4, "b.org/z", "b.org", 1),
        (5, "b.org/unlinked", "b.org", 0),
    ]
    assert_rows(sites.find_orphan_pages(*_make_graph_dfs(spark)), expected)


def test_duplicate_arcs_increase_link_count_but_not_referrer_count(spark, as_if_large):
    _, index = _make_graph_dfs(spark)
    arcs = frame(spark, ARCS + [(2, 4)] * 20 + [(9, 4), (4, 4)])
    assert_rows(sites.estimate_referrers(arcs, index), [("b.org", 21, 2, 1)])
    assert_rows(sites.collapse_to_hosts(arcs, index), [("a.org", "b.org", 21, 2, 1)])


def test_canonicalize_page_name_normalizes_url_variants(spark):
    cases = [
        ("WWW.A.org:80/index.html", "a.org"),
        ("A.org/A", "a.org/A"),
        ("a.org:443/d/index.php", "a.org/d"),
        ("a.org:8080/www.x:80", "a.org:8080/www.x:80"),
        ("a.org/index.html/\nÉ", "a.org/index.html/\nÉ"),
        ("index.html", "index.html"),
        ("", ""),
    ]
    names = frame(spark, cases, "name string, expected string")
    assert_rows(names.select("name", canonicalize_page_name(F.col("name"))), cases)


def test_split_ranks_ignores_unranked_url_variants(spark):
    index = frame(
        spark,
        [(1, "a.org"), (2, "www.a.org"), (3, "b.org"), (4, "B.org")],
        SCHEMAS["page_index"],
    )
    ranks = frame(
        spark, [(1, 0.5), (2, 1.0), (3, 2.0), (9, 1.0)], "id long, rank double"
    )
    assert_rows(sites.split_ranks(ranks, index), [("a.org", 2, 1, 1.5, 1.0)])


def test_duplicate_names_and_paths_differing_in_case_are_not_url_variants(spark):
    names = ["a.org/x", "a.org/x", "a.org/X", "b.org", "b.org", "B.org"]
    ranks = frame(spark, [(i, 1.0) for i in range(6)], "id long, rank double")
    index = frame(spark, enumerate(names), SCHEMAS["page_index"])
    assert_rows(sites.split_ranks(ranks, index), [("b.org", 2, 3, 3.0, 1.0)])


def test_find_sitewide_links_counts_distinct_pages_for_any_host_size(
    spark, as_if_large
):
    footer_url = "http://footer.net/"
    single_page_url = "http://once.net/"
    pages = make_pages_df(
        spark,
        *(
            make_page_row(
                i,
                f"http://a.org/often?utm={i}",
                [footer_url, single_page_url, single_page_url],
            )
            for i in range(10, 20)
        ),
        make_page_row(1, "http://a.org/", [footer_url]),
        make_page_row(2, "http://a.org/bare", []),
        make_page_row(3, "http://a.org/error", None),
        make_page_row(4, "http://tiny.org/", [footer_url]),
        make_page_row(5, None, [footer_url]),
    )
    expected = [
        ("a.org", "footer.net", 2, 3, 2 / 3),
        ("tiny.org", "footer.net", 1, 1, 1.0),
    ]
    assert_rows(host_links.find_sitewide_links(pages), expected)
