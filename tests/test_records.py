"""Tests for parsing raw crawl records and HTML. The malformed bodies and markup are synthetic."""

from html.parser import HTMLParser

from linkloom.jobs.records import check_records, store_links
from linkloom.operators.counters import crawl_stats
from linkloom.operators.page_links import resolve_links
from linkloom.operators.records import parse_wat, wat_from_html
from linkloom.plans.links import html_page_links
from tests.crawls import (
    make_wat_envelope,
    make_record_row,
    make_records_df,
    make_wat_body,
)
from tests.helpers import assert_rows, frame

PAGE_URL = "http://ex.com/p"
VALID_BODY = make_wat_body(PAGE_URL, ["/a"])
MALFORMED_BODIES = [
    b"",
    b" ",
    b"null",
    b"7",
    b'"{}"',
    b"[]",
    b"[" + VALID_BODY + b"]",
    b"{bad",
    b"{'a': 1}",
    VALID_BODY[:-1],
    VALID_BODY[:-9],
]

BODY_CASES = [
    (VALID_BODY, "ok", PAGE_URL, [("A@/href", "/a")]),
    (b" \r\n" + VALID_BODY.replace(b"/", b"\\/"), "ok", PAGE_URL, [("A@/href", "/a")]),
    (VALID_BODY.replace(b"/p", b"/\xff"), "ok", "http://ex.com/�", [("A@/href", "/a")]),
    (make_wat_body(PAGE_URL, []), "ok", PAGE_URL, []),
    (
        make_wat_envelope(
            PAGE_URL,
            [
                7,
                None,
                '{"url": "x"}',
                [],
                {"url": "u", "Path": "p"},
                {"path": "p", "url": "v"},
            ],
        ),
        "ok",
        PAGE_URL,
        [(None, None)] * 4 + [(None, "u"), ("p", "v")],
    ),
    (make_wat_body(PAGE_URL, None), "no_links", PAGE_URL, None),
    (
        make_wat_envelope(PAGE_URL, {"path": "A@/href", "url": "/a"}),
        "no_links",
        PAGE_URL,
        None,
    ),
    (make_wat_envelope(PAGE_URL, ""), "no_links", PAGE_URL, None),
    (make_wat_envelope(PAGE_URL, "[]"), "no_links", PAGE_URL, None),
    (make_wat_body(None, ["/a"]), "no_url", None, [("A@/href", "/a")]),
    (VALID_BODY.replace(b"Envelope", b"envelope"), "no_url", None, None),
    (b"{}", "no_url", None, None),
    (b'{"Envelope": 3}', "no_url", None, None),
    (b'{"Envelope": []}', "no_url", None, None),
    (b'{"_misfit": "x"}', "no_url", None, None),
    *((body, "malformed", None, None) for body in MALFORMED_BODIES),
]

HTML_CASES = [
    (
        """<a href="/1"><A HREF='/2'><a\nhref = /3 class=x><a href=/4/>""",
        ["/1", "/2", "/3", "/4/"],
    ),
    (
        """<a href=" a&amp;b "><a href=""><a href><a href=><a name=top>""",
        [" a&amp;b ", "", "", ""],
    ),
    (
        """<a title="href='no' >" data-href=no hreflang=no href="it's>" href=no>""",
        ["it's>"],
    ),
    (
        """<!-- <a href=no> --><SCRIPT a=">">"<a href=no>"</script ><style><a href=no></style><a href=yes>""",
        ["yes"],
    ),
    (
        """<script><!--</script><a href=1><!--<script>--><a href=2><scripts><a href=3>""",
        ["1", "2", "3"],
    ),
    (
        """<img alt="<a href=no>"><abbr href=no><area href=no>1 < 2 <a href="two\nlines">""",
        ["two\nlines"],
    ),
    ("<a " + "x=1 " * 20_000 + "href=late>", ["late"]),
    ("", []),
    (None, []),
]


def test_parse_wat_returns_status_url_and_links(spark):
    parsed = parse_wat(
        make_records_df(
            spark, *(make_record_row(i, case[0]) for i, case in enumerate(BODY_CASES))
        )
    )
    for row in parsed.collect():
        links = row.links and [tuple(link or (None, None)) for link in row.links]
        assert (bytes(row.payload), row.status, row.page_url, links) == BODY_CASES[
            row.record_id
        ]


def test_counters_distinguish_exceptions_from_silent_skips(spark):
    bodies = {
        "malformed": b"{bad",
        "no url": b"{}",
        "incomplete link": make_wat_body(
            "http://ex.com/", [{"path": "IMG@/src"}, "/b"]
        ),
        "root link on home page": make_wat_body("http://ex.com/", ["/b", "/c"]),
        "nothing before the query": make_wat_body("?u=ex.com", None),
        "short": make_wat_body("ex.com", None),
        "bare scheme": make_wat_body("http://", None),
    }
    rows = [
        make_record_row(i, body, file=name)
        for i, (name, body) in enumerate(bodies.items())
    ]
    rows += [
        make_record_row(90, b"{bad", content_type="Application/JSON"),
        make_record_row(91, b"{bad", content_type=None),
    ]
    assert_rows(
        crawl_stats(make_records_df(spark, *rows, *rows), ["ex.com"], ["file_name"]),
        [
            ("malformed", 1, 1, 1),
            ("no url", 1, 0, 0),
            ("incomplete link", 1, 0, 0),
            ("root link on home page", 1, 1, 0),
            ("nothing before the query", 1, 1, 0),
            ("short", 1, 0, 1),
            ("bare scheme", 1, 0, 0),
            ("f", 0, 0, 0),
        ],
    )


def test_malformed_records_are_quarantined_with_raw_payload(spark, output):
    report = check_records(
        make_records_df(
            spark,
            make_record_row(1, VALID_BODY),
            make_record_row(2, b"\xff{"),
            make_record_row(2, b"\xff{"),
        ),
        output,
    )
    assert report == {
        "records_in": 2,
        "ok": 1,
        "no_links": 0,
        "no_url": 0,
        "malformed": 1,
    }
    assert_rows(spark.read.parquet(f"{output}/quarantine"), [(2, b"\xff{")])


def test_store_links_deduplicates_records(spark, output):
    duplicate_rows = [
        make_record_row(1, make_wat_body(PAGE_URL, ["/a", None, "/a"]))
    ] * 2
    assert store_links(make_records_df(spark, *duplicate_rows), output) == {"links": 3}
    assert_rows(
        spark.read.parquet(f"{output}/links").drop("record_id", "page_url"),
        [
            (0, "A@/href", "/a", True),
            (1, None, None, False),
            (2, "A@/href", "/a", True),
        ],
    )


def test_extracts_anchors_from_html_edge_cases(spark):
    rows = [(i, PAGE_URL, html) for i, (html, _) in enumerate(HTML_CASES)]
    pages = frame(spark, rows, "id int, url string, html string")
    expected = [
        (i, pos, href)
        for i, (_, hrefs) in enumerate(HTML_CASES)
        for pos, href in enumerate(hrefs)
    ]
    assert_rows(
        resolve_links(wat_from_html(pages)).select("id", "pos", "href"), expected
    )


class _AnchorParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.hrefs = []
        self.feed(html.replace("&", "&amp;"))

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value for name, value in attrs if name == "href"][:1]


def test_sample_page_anchors_match_stdlib_html_parser(spark, data_dir, duck):
    pages = duck.sql(
        "SELECT page_id, html FROM pages WHERE html IS NOT NULL"
    ).fetchall()
    expected = [
        (page_id, pos, href)
        for page_id, html in pages
        for pos, href in enumerate(_AnchorParser(html).hrefs)
    ]
    assert_rows(html_page_links(spark, data_dir).drop("target"), expected)
