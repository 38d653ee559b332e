"""Tests for recrawled pages and incremental updates to the tables derived from them."""

import math

import pytest

from linkloom.jobs import hosts, refresh
from linkloom.operators import fetches
from linkloom.sinks.tables import VersionedTable
from tests.crawls import day, make_page_row, make_pages_df
from tests.helpers import assert_rows, stop_before_publishing

DOMAINS = ["ex.com"]
A, B, C = (f"http://ex.com/{name}" for name in "abc")


def test_upserting_stale_fetch_does_not_restore_deleted_edges(spark, output):
    older = make_pages_df(
        spark,
        make_page_row(9, A, ["/old"], None),
        make_page_row(2, B, ["/old"], day(1)),
        make_page_row(3, C, ["/stays"], None),
    )
    newer = make_pages_df(
        spark,
        make_page_row(4, A, ["/tie"], day(2)),
        make_page_row(5, A, ["/new", "/new"], day(2)),
        make_page_row(6, B, None, day(2)),
    )
    for crawl in (older, newer, older):
        refresh.upsert_links(crawl, output, DOMAINS)
    with stop_before_publishing("out_links"):
        refresh.upsert_links(
            make_pages_df(spark, make_page_row(7, C, [], day(9))), output, DOMAINS
        )
    expected = [
        ("ex.com/a", "ex.com/new", 5, day(2)),
        ("ex.com/c", "ex.com/stays", 3, None),
    ]
    assert_rows(refresh.read_stored_links(spark, output), expected)


def test_interrupted_refresh_logs_each_change_exactly_once(spark, output):
    first_crawl = [
        make_page_row(1, "http://a.org", ["http://b.org"]),
        make_page_row(2, "http://b.org", ["http://a.org"]),
    ]
    second_crawl = [
        make_page_row(3, "http://a.org", ["http://c.org"], crawl="c2"),
        make_page_row(4, "http://c.org", ["http://a.org"], crawl="c2"),
    ]
    pages = make_pages_df(
        spark, *first_crawl, *second_crawl, make_page_row(5, None, None, crawl="c3")
    )
    refresh.refresh_rank_table(make_pages_df(spark, *first_crawl), output)
    with stop_before_publishing("ranks"):
        refresh.refresh_rank_table(pages, output)
    assert_rows(
        VersionedTable(spark, f"{output}/ranks").read(),
        [("a.org", 1.0), ("b.org", 1.0)],
    )

    assert [
        refresh.refresh_rank_table(pages, output)["merged_crawls"] for _ in range(2)
    ] == [2, 0]
    assert_rows(VersionedTable(spark, f"{output}/ranks").read(), [])
    assert_rows(
        refresh.rank_change_log(spark, output).read(),
        [
            ("c1", "a.org", "insert", None, 1.0),
            ("c1", "b.org", "insert", None, 1.0),
            ("c2", "a.org", "update", 1.0, 1.0),
            ("c2", "b.org", "delete", 1.0, None),
            ("c2", "c.org", "insert", None, 1.0),
            ("c3", "a.org", "delete", 1.0, None),
            ("c3", "c.org", "delete", 1.0, None),
        ],
    )


def test_late_arriving_crawl_does_not_overwrite_newer_ranks(spark, output):
    def make_cycle(crawl, url_a, url_b):
        return make_page_row(1, url_a, [url_b], crawl=crawl), make_page_row(
            2, url_b, [url_a], crawl=crawl
        )

    may = make_cycle("2025-05", "http://a.org", "http://b.org")
    march = make_cycle("2025-03", "http://c.org", "http://d.org")
    refresh.refresh_rank_table(make_pages_df(spark, *may), output)
    assert refresh.refresh_rank_table(make_pages_df(spark, *may, *march), output) == {
        "merged_crawls": 0
    }
    assert_rows(
        VersionedTable(spark, f"{output}/ranks").read(),
        [("a.org", 1.0), ("b.org", 1.0)],
    )


def test_removed_then_restored_link_has_two_validity_periods(
    spark, as_if_large, output
):
    target = "http://other.org/"
    rows = [
        make_page_row(i, f"{A}?{i}", [target, target], day(i))
        for i in range(1, 10)
        if i != 4
    ]
    rows += [
        make_page_row(20, A, [target], day(4)),
        make_page_row(21, A, None, day(4)),
        make_page_row(22, A, [], day(6, hour=1), status=404),
    ]
    hosts.store_link_history(
        make_pages_df(spark, *rows, make_page_row(23, B, [target], None)), output
    )
    history = spark.read.parquet(f"{output}/history")
    closed_period = ("ex.com/a", "other.org", day(1), day(4), 3)
    open_period = ("ex.com/a", "other.org", day(5), None, 5)
    assert_rows(history, [closed_period, open_period])
    for as_of, active_links in [
        (day(1), [closed_period]),
        (day(4), []),
        (day(30), [open_period]),
    ]:
        assert_rows(hosts.links_as_of(history, as_of), active_links)


@pytest.mark.usefixtures("as_if_large")
def test_link_churn_compares_only_consecutive_crawls(spark):
    pages = make_pages_df(
        spark,
        *(make_page_row(i, A, ["/x", f"/y{i % 2}"]) for i in range(10, 20)),
        make_page_row(2, A, ["/x", "/z"], crawl="c2"),
        make_page_row(3, B, None),
        make_page_row(4, B, [], crawl="c2"),
        make_page_row(5, "http://elsewhere.org", [], crawl="c3"),
        make_page_row(6, A, ["/x"], crawl="c4"),
    )
    assert_rows(
        fetches.link_churn(pages, DOMAINS),
        [("c2", "ex.com/a", 1, 2, 1), ("c2", "ex.com/b", 0, 0, 0)],
    )


def test_change_rates_count_only_anchor_set_changes(spark, as_if_large):
    pages = make_pages_df(
        spark,
        make_page_row(1, A, ["/x", "/y"], day(1)),
        make_page_row(
            2,
            A + "?again",
            ["/y", "/x", "/x", None, {"path": "IMG@/src", "url": "/i"}],
            day(3),
        ),
        make_page_row(3, A, [], day(5)),
        make_page_row(4, A, None, day(9)),
        make_page_row(5, A, ["/z"], None),
        make_page_row(6, B, ["/x"], day(1)),
        make_page_row(7, B, ["/y"], day(1)),
        make_page_row(8, C, [], day(1)),
    )
    expected = [("ex.com/a", 2, 1, math.log(2.5 / 1.5) / 2), ("ex.com/b", 1, 1, None)]
    assert_rows(fetches.change_rates(pages), expected)


def test_find_broken_links_uses_only_latest_fetch_of_target(spark):
    pages = make_pages_df(
        spark,
        make_page_row(1, A, ["/b", "/c", "/c", "/never"], day(2)),
        make_page_row(2, B, ["/c"], None, status=404),
        make_page_row(3, B, [], day(1), status=None),
        make_page_row(4, C, [], day(1)),
        make_page_row(5, C + "?again", None, day(1), status=500),
    )
    assert_rows(
        fetches.find_broken_links(pages, DOMAINS),
        [("ex.com/a", "ex.com/c", 500, day(1))],
    )
