"""Tests for reading and writing edge, arc, index and rank files."""

import pytest
from pyspark.errors import AnalysisException

from linkloom.sinks import text as sinks
from linkloom.sources import text
from tests.crawls import read_output_lines
from tests.helpers import assert_rows, frame

EDGE_LINES = [
    ("a b c", "ok", "a", "b"),
    ("a\t\x0b b \x0c", "ok", "a", "b"),
    (" a b", "ok", "", "a"),
    ("# note", "ok", "#", "note"),
    ('"A" b c', "ok", '"A"', "b c"),
    *((line, "dropped", None, None) for line in ["", " ", "a", "a ", "a b"]),
]

ARC_LINES = [
    ("1 2 x", "ok", 1, 2),
    ("+007\t -9223372036854775808 ", "ok", 7, -(2**63)),
    ("0" * 30 + "1 -0", "ok", 1, 0),
    *((line, "skipped", None, None) for line in ["", "#1 2"]),
    *(
        (line, "bad", None, None)
        for line in [
            " ",
            "1",
            "1 ",
            "1 x",
            " 1 2",
            " #",
            "1.0 2",
            "1 2L",
            "١ 2",
            "1 9223372036854775808",
            "1 -",
        ]
    ),
]

INDEX_LINES = [
    ("ex.com 3 extra", "ok", 3, "ex.com"),
    ("\t+3", "ok", 3, ""),
    ("# 4", "ok", 4, "#"),
    *((line, "bad", None, None) for line in ["", "ex.com", "ex.com\t\t3", "3 ex.com"]),
]


@pytest.mark.parametrize(
    ("parse", "cases", "fields"),
    [
        (text.parse_edge_lines, EDGE_LINES, ["src", "dst"]),
        (text.parse_arc_lines, ARC_LINES, ["src", "dst"]),
        (text.parse_index_lines, INDEX_LINES, ["id", "name"]),
    ],
)
def test_line_parsers_handle_edge_cases(spark, parse, cases, fields):
    lines_df = frame(spark, [case[:1] for case in cases], "line_text string")
    assert_rows(parse(lines_df).select("line_text", "status", *fields), cases)


@pytest.mark.parametrize(
    ("read", "row"), [(text.read_arcs, (1, 2)), (text.read_index, (2, "1"))]
)
def test_strict_read_raises_on_malformed_line(spark, tmp_path, read, row):
    (tmp_path / "lines.txt").write_text("1\t2\nbroken\n")
    with pytest.raises(text.BadLineError, match="broken"):
        read(spark, str(tmp_path))
    assert_rows(read(spark, str(tmp_path), strict=False), [row])


def test_edges_are_written_unquoted_with_separators_escaped(spark, output):
    rows = [("007", ' "a" ', "b\tc\r\n"), ("", "", "x"), ("a/b", "é", "y")]
    edges_df = frame(spark, rows, "label string, src string, dst string")
    assert sinks.write_edges_by_domain(edges_df, output) == 3
    assert read_output_lines(f"{output}/label=007") == [' "a" \tb%09c%0D%0A']
    assert_rows(
        text.read_written_edges(spark, output, labelled=True),
        [("007", ' "a" ', "b%09c%0D%0A"), *rows[1:]],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_edges(edges_df, output)


def test_empty_output_round_trips(spark, output):
    assert (
        sinks.write_edges_by_domain(
            frame(spark, [], "label string, src string, dst string"), output
        )
        == 0
    )
    assert_rows(text.read_written_edges(spark, output, labelled=True), [])


def test_ranks_round_trip_exactly(spark, output):
    rows = [("a,(b),1.0", 1.0), ("", 0.00015), ("line separator", 1 / 3)]
    ranks_df = frame(spark, rows, "id string, rank double")
    sinks.write_ranks(ranks_df, f"{output}/text")
    sinks.write_ranks(ranks_df, f"{output}/table", format="parquet")
    assert {"(a,(b),1.0,1.0)", "(,1.5E-4)"} < set(read_output_lines(f"{output}/text"))
    assert_rows(text.read_ranks(spark, f"{output}/text", "id"), rows, tolerance=0)
    assert_rows(spark.read.parquet(f"{output}/table"), rows, tolerance=0)
