"""Tests for the rules that convert links into page edges and host edges."""

import random

import duckdb
import pytest

from linkloom.operators import domains, host_links, page_links
from linkloom.operators.skew import BROADCAST_ROWS
from linkloom.plans import links_sql
from linkloom.runtime.session import sql_settings
from linkloom.sources.tables import SCHEMAS
from tests.crawls import make_page_row, make_pages_df
from tests.helpers import arrow_table, assert_matches_sql, assert_rows, frame

NESTED_PAGE_URL = "http://ex.com/a/b/p.html"

PAGE_CASES = [
    (NESTED_PAGE_URL, "https://ex.com/x/?q=1#f", "ex.com/x"),
    (NESTED_PAGE_URL, "//cdn.ex.com/y", "cdn.ex.com/y"),
    (NESTED_PAGE_URL, "/r/s", "ex.com/r/s"),
    (NESTED_PAGE_URL, "q.php", "ex.com/a/b/q.php"),
    (NESTED_PAGE_URL, "../u.html", "ex.com/a/u.html"),
    (NESTED_PAGE_URL, "../../u.html", "ex.com/u.html"),
    (NESTED_PAGE_URL, "../../../u.html", "error"),
    (NESTED_PAGE_URL, "../" * 20_000 + "u.html", "error"),
    (NESTED_PAGE_URL, "/a%20b", "ex.com/a"),
    (NESTED_PAGE_URL, "/", "ex.com"),
    (NESTED_PAGE_URL, "/x//", "ex.com/x/"),
    (NESTED_PAGE_URL, "/x/\n", "ex.com/x/\n"),
    (NESTED_PAGE_URL, "/\U0001f600/", "ex.com/\U0001f600"),
    (NESTED_PAGE_URL, "p.html", "skip"),
    (NESTED_PAGE_URL, "q.html\n", "skip"),
    (NESTED_PAGE_URL, "q.php?id=1", "skip"),
    (NESTED_PAGE_URL, "sub/q.html", "skip"),
    (NESTED_PAGE_URL, "./q.html", "skip"),
    (NESTED_PAGE_URL, "#top", "skip"),
    (NESTED_PAGE_URL, "", "skip"),
    (NESTED_PAGE_URL, "mailto:me@ex.com", "skip"),
    (NESTED_PAGE_URL, "javascript-tips.html", "skip"),
    (NESTED_PAGE_URL, "http://other.org/z", "skip"),
    (NESTED_PAGE_URL, "http://other.org/s?u=ex.com", "other.org/s"),
    (NESTED_PAGE_URL, "http://flex.com/z", "flex.com/z"),
    (NESTED_PAGE_URL, "HTTP://ex.com/z", "HTTP://ex.com/z"),
    (NESTED_PAGE_URL, "?u=ex.com", "error"),
    (NESTED_PAGE_URL, "http:///?ex.com", "skip"),
    ("http://ex.com/", "/about", "error"),
    ("http://ex.com/", "q.html", "skip"),
    ("http://ex.com/d/", "q.html", "ex.com/q.html"),
    ("http://ex.com/a/b", "../u.html", "skip"),
]

HOST_CASES = [
    ("https://other.org/z#f", "other.org"),
    ("http://other.org:8080/", "other.org:8080"),
    ("http://blog.ex.com/", "blog.ex.com"),
    ("page.html", "page.html"),
    ("dir/page.html", "dir"),
    ("mailto:me@other.org", "mailto:me@other.org"),
    ("ftp://other.org/f", "ftp:"),
    ("http://ex.com/", None),
    ("http://x.co/", None),
    ("//other.org/z", None),
    ("/r", None),
    ("../r", None),
    ("?p=2", None),
    ("javascript:go()", None),
    ("", None),
]

IMAGE_WITHOUT_URL = {"path": "IMG@/src", "url": None}


def test_resolves_hrefs_to_page_targets(spark):
    pages_df = make_pages_df(
        spark,
        *(make_page_row(i, url, [href]) for i, (url, href, _) in enumerate(PAGE_CASES)),
    )
    actual = {
        row.record_id: row.dst or row.outcome
        for row in page_links.link_outcomes(pages_df, ["ex.com"]).collect()
    }
    assert actual == {i: expected for i, (_, _, expected) in enumerate(PAGE_CASES)}


def test_extracts_hosts_from_hrefs(spark):
    pages_df = make_pages_df(
        spark,
        make_page_row(1, "http://www.ex.com/a?x=1", [href for href, _ in HOST_CASES]),
    )
    assert host_links.classify_host_links(pages_df).first().link_hosts == [
        host for _, host in HOST_CASES
    ]


def test_link_error_drops_remaining_links_except_in_skip_link_mode(spark):
    pages_df = make_pages_df(
        spark,
        make_page_row(
            1, "http://ex.com/p", ["/a", IMAGE_WITHOUT_URL, "/b", "http://o.org"]
        ),
        make_page_row(
            2,
            "http://ex.com/",
            ["http://ex.com/a", "/b", "http://ex.com/c", "http://n.org"],
        ),
    )
    strict_edges = [
        ("ex.com", "ex.com/p", "ex.com/a"),
        ("ex.com", "ex.com", "ex.com/a"),
    ]
    recovered_edges = [
        ("ex.com", "ex.com/p", "ex.com/b"),
        ("ex.com", "ex.com", "ex.com/c"),
    ]
    assert_rows(page_links.page_graph(pages_df, ["ex.com"]), strict_edges)
    assert_rows(
        page_links.page_graph(pages_df, ["ex.com"], "skip_link"),
        strict_edges + recovered_edges,
    )
    assert_rows(host_links.host_graph(pages_df), [("ex.com", "n.org")])
    assert_rows(
        host_links.host_graph(pages_df, "skip_link"),
        [("ex.com", "n.org"), ("ex.com", "o.org")],
    )
    with pytest.raises(ValueError, match="on_error"):
        page_links.page_graph(pages_df, ["ex.com"], "ignore")


def test_page_uses_first_matching_domain_but_edges_route_to_all_matches(spark):
    pages_df = make_pages_df(
        spark,
        make_page_row(1, "http://docs.ex.com/p", ["/a", "http://ex.com/b"]),
        make_page_row(2, "http://other.org/p?r=ex.com", ["http://ex.com/a"]),
    )
    edge = ("docs.ex.com/p", "docs.ex.com/a")
    edges_df = page_links.page_graph(pages_df, ["docs.ex.com", "ex.com", "ex.com"])
    assert_rows(edges_df, [("docs.ex.com", *edge), ("ex.com", *edge)])
    assert_rows(page_links.page_graph(pages_df, []), [])


def test_label_is_first_domain_segment(spark):
    edges_df = frame(spark, [("a.b.org/x", "y")], "src string, dst string")
    routed_df = domains.route_by_domain(edges_df, ["b.org", "a.b", "c.d"])
    assert_rows(
        domains.with_domain_labels(routed_df),
        [("a", "a.b.org/x", "y"), ("b", "a.b.org/x", "y")],
    )


@pytest.mark.parametrize("listed", [["localhost"], ["ex.com", "ex.org"]])
def test_rejects_invalid_domain_lists(spark, listed):
    for domain_input in (
        listed,
        frame(spark, enumerate(listed), "domain_no long, domain string"),
    ):
        with pytest.raises(ValueError):
            domains.validate_labels(domain_input)


@pytest.mark.parametrize(
    ("filler", "broadcast_rows"),
    [(0, 100), (50_000, 100_000), (50_000, 100)],
    ids=["plan", "automaton", "join"],
)
def test_domain_matching_preserves_order_for_any_list_size(
    spark, filler, broadcast_rows
):
    names = [
        "docs.example.com",
        *(f"site{i}.example.org" for i in range(filler)),
        "example.com",
        "é",
        "x",
        "",
        "x",
    ]
    texts = [
        "http://docs.example.com/é?site7.example.org",
        "site49999.example.org",
        "x",
        "x",
        "xx" * 900,
        "",
        None,
    ]
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        domain_list = domains.build_domain_list(
            frame(spark, enumerate(names), "domain_no long, domain string")
        )
        matched_df = domains.with_domains(
            frame(spark, zip(texts), "url string"), "url", domain_list
        )
    expected = [
        (
            text,
            [
                name
                for name in dict.fromkeys(names)
                if text is not None and name in text
            ],
        )
        for text in texts
    ]
    assert_rows(matched_df, expected)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_coverage_reports_domains_shadowed_by_earlier_matches(spark, broadcast_rows):
    pages_df = make_pages_df(
        spark,
        *(make_page_row(i, "http://docs.ex.com/ex.com", ["/a"]) for i in (1, 2)),
        make_page_row(3, None, None),
    )
    domains_df = frame(
        spark,
        enumerate(["docs.ex.com", "ex.com", "none", "docs.ex.com"]),
        "domain_no long, domain string",
    )
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        coverage_df = page_links.domain_coverage(pages_df, domains_df)
    assert_rows(
        coverage_df, [("docs.ex.com", 2, 2, 1), ("ex.com", 2, 0, 1), ("none", 0, 0, 0)]
    )


def test_link_rules_match_reference_sql_on_fuzzed_urls(spark):
    # Generate synthetic, deliberately malformed URLs.
    rng = random.Random(1)
    prefixes = [
        "",
        "",
        "http://",
        "https://",
        "//",
        "/",
        "../",
        "../../",
        "#",
        "mailto",
        "javascript",
        ".",
    ]
    parts = [
        "ex.com",
        "ex.com",
        "o.org",
        "/",
        "/",
        "a",
        "../",
        ".html",
        ".php",
        "?",
        "#",
        "%",
    ]
    parts += [" ", "\n", "\t", "é", "\U0001f600"]

    def make_random_url():
        return (
            None
            if rng.random() < 0.02
            else rng.choice(prefixes) + "".join(rng.choices(parts, k=rng.randrange(6)))
        )

    def make_random_link():
        path = rng.choices(["A@/href", "IMG@/src", None], [40, 5, 1])[0]
        texts = [None, " ", "É A\x0b b ", "É a b"]
        return (
            None
            if rng.random() < 0.02
            else {"path": path, "url": make_random_url(), "text": rng.choice(texts)}
        )

    rows = [
        make_page_row(
            i, make_random_url(), [make_random_link() for _ in range(rng.randrange(9))]
        )
        for i in range(4_000)
    ]
    rows.append(make_page_row(-1, "ex.com", None))
    pages_df = make_pages_df(spark, *rows)
    domain_names = ["a.php", "ex.com"]
    duck = duckdb.connect()
    duck.register("wat_pages", arrow_table(rows, SCHEMAS["wat_pages"]))
    duck.register(
        "crawl_domains", arrow_table(enumerate(domain_names), SCHEMAS["crawl_domains"])
    )

    resolved_df = (
        page_links.resolve_links(pages_df)
        .dropna(subset="kind")
        .select("record_id", "pos", "kind", "target")
    )
    outcomes_df = page_links.link_outcomes(pages_df, domain_names).select(
        "record_id", "pos", "src", "outcome", "dst"
    )
    assert_matches_sql(resolved_df, duck, links_sql.RESOLVED_LINKS)
    assert_matches_sql(outcomes_df, duck, links_sql.LINK_OUTCOMES)
    assert_matches_sql(
        page_links.page_graph(pages_df, domain_names), duck, links_sql.DOMAIN_EDGES
    )
    assert_matches_sql(
        page_links.lenient_edge_counts(pages_df, domain_names),
        duck,
        links_sql.LENIENT_EDGE_COUNTS,
    )
    assert_matches_sql(
        host_links.host_edge_counts(pages_df), duck, links_sql.HOST_EDGE_COUNTS
    )
    anchor_texts_df = host_links.anchor_texts(pages_df).select(
        "host", "place", "anchor_text", "source_hosts", "link_count"
    )
    assert_matches_sql(anchor_texts_df, duck, links_sql.ANCHOR_TEXTS)


def test_prunes_join_candidates_for_large_domain_list(spark):
    domains_df = spark.range(3_000).selectExpr(
        "concat('www.site', id, '.example') AS domain", "id AS domain_no"
    )
    urls_df = spark.range(2_900, 3_100).selectExpr(
        "concat('https://www.site', id, '.example/a/long/path.html') AS text"
    )
    candidates = {
        tuple(row)
        for row in domains._find_candidate_domains(urls_df, domains_df).collect()
    }
    names = [f"www.site{i}.example" for i in range(2_900, 3_000)]
    assert (
        candidates >= {(f"https://{name}/a/long/path.html", name) for name in names}
        and len(candidates) < 130
    )
