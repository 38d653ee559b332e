"""Tests for main text extraction on synthetic sites with known article content."""

import html
import re

import pytest

from linkloom.llm import queries
from linkloom.llm.html_pages import parse_page
from linkloom.llm.html_templates import deduce_templates, extract_main_text
from linkloom.operators.skew import BROADCAST_ROWS
from linkloom.runtime.session import sql_settings
from tests.helpers import assert_rows
from tests.llm.samples import PAGE_SCHEMA, make_df_with_conflicting_columns, prose


def make_line(seed, num_words=40):
    return " ".join(prose(seed, num_words).split())


def make_article(seed):
    """Generate a title and paragraphs. Articles with odd seeds share a closing paragraph."""
    return [
        make_line(seed, 5),
        *(make_line(1000 * seed + n) for n in range(1 + seed % 4)),
        *["Thanks for reading."] * (seed % 2),
    ]


def wrap_in_tag(tag, texts):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def links(seed):
    return wrap_in_tag(
        "li", (f'<a href="/{n}">{make_line(seed + n, 4)}</a>' for n in range(5))
    )


def semantic_page(seed, title, *paragraphs):
    return (
        f"<header><h1>Site</h1></header><nav>{links(1)}</nav><div class='cookie-notice'>{make_line(2)}</div>"
        f"<div class='page has-sidebar'><main><article><header><h1>{title}</h1></header>{wrap_in_tag('p', paragraphs)}"
        f"<div class=ad>{make_line(seed + 500)}</div><form><label>Mail</label></form></article>"
        f"<section id=comments>{wrap_in_tag('article', [make_line(seed + 600, 300)])}</section></main>"
        f"<aside>{make_line(seed + 700)}</aside></div><footer>{make_line(3)}</footer>"
    )


def opaque_page(seed, title, *paragraphs):
    """Build a page whose boilerplate, around and inside the article, is detectable only by comparing pages."""
    return (
        f"<div><ul>{links(1)}</ul></div><div>{wrap_in_tag('p', [make_line(4, 200), make_line(5, 200)])}</div>"
        f"<div><h1>{title}</h1><div class=x{seed}>{wrap_in_tag('p', paragraphs)}<p class=q>Print this page</p>"
        f"<div class=z>{make_line(6 + seed % 3, 12)}</div><ul>{links(seed + 800)}</ul></div></div><div>{make_line(7, 150)}</div>"
    )


def table_page(seed, title, *paragraphs):
    return (
        f"<table><tr><td colspan=2>{make_line(8, 150)}<tr><td><ul>{links(seed + 900)}</ul>"
        f"<td><h2>{title}</h2>{wrap_in_tag('div', paragraphs)}<tr><td>{make_line(9, 150)}</table>"
    )


def run_extraction(spark, rows):
    pages_df = make_df_with_conflicting_columns(spark, rows, PAGE_SCHEMA)
    return extract_main_text(pages_df, deduce_templates(pages_df))


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b</b>c &amp;lt; &#233;&copy;\n\t d<p>e<br>f",
            ["a bc &lt; é© d", "e", "f"],
        ),
        (
            '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>y -->z<TITLE>t</TITLE>',
            ["z"],
        ),
        ('<p title="a>b">1 < 2 > 0</p></div></p>x<a href="cut', ["1 < 2 > 0", "x"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parses_malformed_html_into_clean_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_extracts_articles_from_three_layouts(spark, as_if_large, broadcast_rows):
    layouts = {"semantic": semantic_page, "opaque": opaque_page, "table": table_page}
    seeds = [*range(10, 22), *[10] * 9]
    rows = [
        (n, f"https://{host}.example/{n}", layouts[host](n, *make_article(n)))
        for host in layouts
        for n in seeds
    ]
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        texts_df = run_extraction(spark, rows)
    assert_rows(
        texts_df.drop("n_chars"),
        [(seed, url, "\n".join(make_article(seed))) for seed, url, _ in rows],
    )


def plain_page(seed, title, *paragraphs):
    """Build a page with its article at the DOM position where :func:`opaque_page` has boilerplate."""
    return f"<div><ul>{links(1)}</ul></div><div><h1>{title}</h1>{wrap_in_tag('p', paragraphs)}</div>"


def with_boilerplate(layout):
    return (
        lambda *args: f"<div id=top>{make_line(1, 60)}</div><div id=middle>{layout(*args)}</div>"
    )


def test_infers_template_for_rare_layout_on_large_host(spark):
    host_layouts = {
        "apart": (semantic_page, opaque_page),
        "overlapping": (plain_page, opaque_page),
        "framed": (with_boilerplate(table_page), with_boilerplate(opaque_page)),
    }
    rows = [
        (n, f"//{host}/{n}", host_layouts[host][n < 22](n, *make_article(n)))
        for host in host_layouts
        for n in range(10, 710)
    ]
    assert_rows(
        run_extraction(spark, rows).drop("n_chars"),
        [(n, url, "\n".join(make_article(n))) for n, url, _ in rows],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_removes_boilerplate_from_many_small_sections(
    spark, as_if_large, broadcast_rows
):
    def make_page(n):
        return f"<div><h1>Title {n}</h1><p>{make_line(n)}</p><p class=q>Filed under section {n // 3}</p></div>"

    page_keys = [("//large", n) for n in [*range(3_300), 0]] + [
        ("//small", n) for n in range(6)
    ]
    cases = [
        (n, url, make_page(n), f"Title {n}\n{make_line(n)}") for url, n in page_keys
    ]
    cases += [(None, "//large", None, ""), (1, None, "bare", "bare")]
    pages_df = make_df_with_conflicting_columns(
        spark, [case[:3] for case in cases], PAGE_SCHEMA
    )
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        templates_df = deduce_templates(pages_df)
        texts_df = extract_main_text(pages_df, templates_df)
    assert_rows(texts_df.drop("n_chars"), [(*case[:2], case[3]) for case in cases])
    template_sizes = [
        len(row.fixed_texts) for row in templates_df.filter("host = 'large'").collect()
    ]
    # The empty page counts as a second layout, so each section notice is stored for both the host and its own layout.
    assert max(template_sizes) < 1_100 and sum(template_sizes) == 2 * 1_100


def test_template_nests_equivalence_classes_and_excludes_unordered_ones(spark):
    def make_page(seed):
        unordered_headings = wrap_in_tag(
            "h5", ["left", "right"][:: 1 if seed % 4 else -1]
        ) * (seed % 2 == 0)
        return f"<div><h3>Fixed</h3>{'<dl><dt>Price</dt></dl>' * (seed % 3)}{unordered_headings}<p>{make_line(seed)}</div>"

    [template] = deduce_templates(
        make_df_with_conflicting_columns(
            spark, [(n, "//h", make_page(n)) for n in range(12)], PAGE_SCHEMA
        )
    ).collect()
    elements, blocks, _ = parse_page(make_page(2))
    parts_by_role = {role.role: (role.part, role.outer_part) for role in template.roles}
    parts_by_tag = {
        element.tag: parts_by_role.get(element.role) for element in elements
    }
    assert (
        parts_by_tag["div"]
        == parts_by_tag["h3"]
        == parts_by_tag["p"]
        == (0, 0)
        != parts_by_tag["dl"]
        == parts_by_tag["dt"]
    )
    assert {block.text for block in blocks if block.token in template.fixed_texts} == {
        "Fixed",
        "Price",
    }


def test_handles_edge_case_pages(spark):
    article = make_article(13)
    long_article = [make_line(n) for n in range(3000)]
    page = semantic_page(13, *article)
    text = "\n".join(article)
    cases = [(1, "http://a", None, ""), (2, "http://a", "", "")]
    cases += [(None, None, page, text), (3, "", "bare  text", "bare text")]
    cases += [(4, "http://copies", page, text)] * 5 + [
        (5, "http://a", "<nav>menu</nav>", "")
    ]
    cases += [
        (6, "http://long", wrap_in_tag("p", long_article), "\n".join(long_article))
    ]
    cases += [
        (7, "http://near", semantic_page(13, *article, f"v{n}"), f"{text}\nv{n}")
        for n in range(4)
    ]
    assert_rows(
        run_extraction(spark, [case[:3] for case in cases]),
        [(*case[:2], case[3], len(case[3])) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()


def test_extracts_article_blocks_from_sample_pages(spark, data_dir, corpus):
    expected = []
    for page_id, url, source in corpus.table("pages").fetchall():
        article_html = "".join(
            re.findall("<article>(.*)</article>", source or "", re.DOTALL)
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article_html)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.main_texts(spark, data_dir), expected)
