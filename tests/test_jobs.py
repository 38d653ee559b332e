"""End-to-end job tests on a small synthetic crawl that includes deliberately corrupted archives."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from linkloom import cli
from linkloom.jobs import edge_files, extract, hosts, rank
from linkloom.sinks.tables import VersionedTable
from linkloom.sources.archives import Crawl
from linkloom.sources.text import BadLineError, read_ranks
from tests import brute_force
from tests.crawls import (
    make_archive,
    read_output_lines,
    make_record_row,
    make_records_df,
    make_wat_body,
    write_crawl,
)
from tests.helpers import assert_rows, frame, random_graph

DOMAINS = ["ex.com", "other.org"]
ARCHIVES = {
    "0/a.gz": make_archive(
        make_wat_body(
            "http://ex.com/a", ["/b c", "/b c", "/t\tab", "http://other.org/"]
        ),
        b"{bad",
    ),
    "0/b.gz": make_archive(
        make_wat_body("http://ex.com/b c", ["/a", "http://x\ty/", "http://x%09y/"]),
        b"{}",
    )[:-30],
    "1/c.gz": make_archive(
        make_wat_body("http://other.org/", ["http://other.org/p", "/q"]),
        make_wat_body("http://ex.com/a", ["/b c"]),
    ),
    "unlisted.gz": make_archive(make_wat_body("http://ex.com/hidden", ["/a"])),
}
EX_EDGES = [
    ("ex.com/a", "ex.com/b c"),
    ("ex.com/a", "ex.com/t%09ab"),
    ("ex.com/b c", "ex.com/a"),
]
EXPECTED_SCAN_COUNTS = {
    "archives": 4,
    "missing_archives": 1,
    "damaged_archives": 1,
    "records_in": 5,
}


@pytest.fixture
def crawl(tmp_path) -> Crawl:
    return write_crawl(
        tmp_path, ARCHIVES, ["0/a.gz", "gone.gz", "0/b.gz", "0/a.gz", "1/c.gz"]
    )


def _write_text_files(directory: Path, **contents: str) -> str:
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_text(content)
    return str(directory)


def test_cli_extracts_page_graphs(spark, crawl, output, capsys):
    input_args = [
        "--manifest",
        crawl.manifest,
        "--prefix",
        crawl.prefix,
        "--domains",
        *DOMAINS,
    ]
    cli.main(["extract-pages", "--output", output, *input_args])
    assert json.loads(capsys.readouterr().out) == {
        **EXPECTED_SCAN_COUNTS,
        "page_exceptions": 2,
    }
    assert sorted(read_output_lines(f"{output}/edges/label=ex")) == [
        "\t".join(edge) for edge in EX_EDGES
    ]
    assert read_output_lines(f"{output}/edges/label=other") == [
        "other.org\tother.org/p"
    ]
    assert_rows(
        spark.read.parquet(f"{output}/bad_archives"),
        [("gone.gz", "missing"), ("0/b.gz", "damaged")],
    )


def test_deduplicates_host_edges_after_escaping(spark, crawl, output):
    assert extract.extract_host_graph(spark, output, crawl) == {
        **EXPECTED_SCAN_COUNTS,
        "host_exceptions": 1,
    }
    assert sorted(read_output_lines(f"{output}/edges")) == [
        "ex.com\tother.org",
        "ex.com\tx%09y",
    ]


def test_writes_sorted_page_graphs_in_skip_link_mode(
    spark, as_if_large, tmp_path, output
):
    targets = [f"ex.com/{i * 7 % 20}" for i in range(20)]
    page = make_wat_body(
        "http://ex.com/", ["/fails", *(f"//{target}" for target in targets)]
    )
    crawl = write_crawl(tmp_path, {"a.gz": make_archive(page)})
    extract.extract_page_graphs(
        spark, output, crawl, DOMAINS, on_error="skip_link", sort=True
    )
    assert read_output_lines(f"{output}/edges/label=ex") == [
        f"ex.com\t{target}" for target in sorted(targets)
    ]


@pytest.mark.parametrize(
    "job",
    [extract.extract_page_graphs, extract.extract_in_ranges, rank.rank_crawl_pages],
)
def test_validates_domains_before_reading_input(spark, output, job):
    with pytest.raises(ValueError, match="share a label"):
        job(spark, output, Crawl("no-manifest", "no-prefix"), ["ex.com", "ex.org"])


@pytest.mark.parametrize("command", ["merge-edges", "export-graph", "rank-edges"])
def test_rejects_existing_output_without_overwriting(spark, tmp_path, command):
    output = _write_text_files(tmp_path / "earlier", result="keep me")
    with pytest.raises(FileExistsError):
        cli.main([command, "--edges", "no-input", "--output", output])
    assert Path(output, "result").read_text() == "keep me"


def test_ranges_resume_without_rereading_or_double_counting(spark, crawl, output):
    def interrupt_second_range(range_index: int) -> None:
        if range_index == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        extract.extract_in_ranges(
            spark,
            output,
            crawl,
            DOMAINS,
            ranges=2,
            before_publish=interrupt_second_range,
        )
    Path(crawl.prefix, "0/a.gz").write_bytes(b"")
    for _ in range(2):
        assert extract.extract_in_ranges(spark, output, crawl, DOMAINS, ranges=2) == {
            **EXPECTED_SCAN_COUNTS,
            "page_exceptions": 2,
        }
    table = extract.EdgeCountTable(spark, output)
    expected_counts = [
        ("ex", *edge, count, 0) for edge, count in zip(EX_EDGES, [3, 1, 1], strict=True)
    ]
    assert_rows(
        table.read(), [*expected_counts, ("other", "other.org", "other.org/p", 1, 1)]
    )
    assert table.version == 2
    assert_rows(
        VersionedTable(spark, f"{output}/bad_archives").read(),
        [("gone.gz", "missing"), ("0/b.gz", "damaged")],
    )
    with pytest.raises(ValueError, match="begun with another"):
        extract.extract_in_ranges(
            spark, output, replace(crawl, last=2), DOMAINS, ranges=2
        )


def test_host_ranges_resume_without_rereading_or_double_counting(spark, crawl, output):
    def interrupt_third_range(range_index: int) -> None:
        if range_index == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        extract.extract_hosts_in_ranges(
            spark, output, crawl, ranges=6, before_publish=interrupt_third_range
        )
    Path(crawl.prefix, "0/a.gz").write_bytes(b"")
    assert extract.extract_hosts_in_ranges(spark, output, crawl, ranges=6) == {
        **EXPECTED_SCAN_COUNTS,
        "host_exceptions": 1,
    }
    edge_counts_df = extract.EdgeCountTable(spark, output, labelled=False).read()
    assert_rows(
        edge_counts_df, [("ex.com", "other.org", 1, 0), ("ex.com", "x%09y", 2, 2)]
    )


def test_ranks_manifest_hosts_without_splitting_names_on_delimiters(
    spark, tmp_path, output
):
    page = make_wat_body(
        "http://a.org/", ["http://two words, (b).org/"] * 2 + ["http://x\ty/"]
    )
    report = rank.rank_manifest_hosts(
        spark,
        output,
        write_crawl(tmp_path, {"a": make_archive(page)}, ["a", "gone", "a"]),
    )
    assert (report["records_in"], report["missing_archives"]) == (1, 1)
    expected = [
        ("two words, (b).org", 0.21375, 1),
        ("x%09y", 0.21375, 2),
        ("a.org", 0.15, 3),
    ]
    assert_rows(spark.read.parquet(f"{output}/places"), expected)
    assert [
        line[1:].rpartition(",")[0] for line in read_output_lines(f"{output}/ranks")
    ] == [row[0] for row in expected]


def test_aggregates_hosts_by_registered_domain(spark, output):
    valid_links = [
        (" WWW.A.org:80\t", "shop.b.co.uk"),
        ("a.org", "b.co.uk"),
        ("m.a.org", "a.org"),
        ("x.org", "x.org"),
    ]
    invalid_links = [
        ("n.a.org", host)
        for host in (
            "index.html",
            "me@c.org",
            "c..org",
            "c.org.",
            "c",
            "c.org:1:2",
            "c d.org",
        )
    ]
    report = hosts.rank_registered_domains(
        frame(spark, valid_links + invalid_links, "src string, dst string"), output
    )
    assert report == {"ranked": 2, "set_aside": len(invalid_links)}
    assert_rows(
        spark.read.parquet(f"{output}/places"),
        [("b.co.uk", 2, 0.2775, 1), ("a.org", 3, 0.15, 2)],
    )
    assert_rows(spark.read.parquet(f"{output}/quarantine"), invalid_links)


def test_extend_indexed_graph_preserves_ids_and_is_idempotent(spark, tmp_path, output):
    arcs_path = _write_text_files(tmp_path / "arcs", old="1\t2\n1\t2\n2\t40\nbad\n")
    index_path = _write_text_files(tmp_path / "index", old="a\t1\nb\t7\nb\t2\n")
    links_df = frame(
        spark,
        [("a", "b"), ("a", "new one"), ("a", "new%20one"), ("", "")],
        "src string, dst string",
    )
    assert edge_files.extend_indexed_graph(
        spark, arcs_path, index_path, links_df, output
    ) == {"index_entries": 5, "arcs": 5}
    expected = [
        ("a", "b", 1, 2, False),
        ("a", "new%20one", 1, 42, True),
        ("", "", 41, 41, True),
    ]
    assert_rows(spark.read.parquet(f"{output}/links"), expected)
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_text"), [("bad",)]
    )

    edge_files.extend_indexed_graph(
        spark, f"{output}/arcs", f"{output}/index", links_df, f"{output}-again"
    )
    assert_rows(
        spark.read.parquet(f"{output}-again/links"),
        [(*row[:4], False) for row in expected],
    )
    overflow_index_path = _write_text_files(tmp_path / "full", old=f"a\t{2**63 - 2}\n")
    with pytest.raises(OverflowError):
        edge_files.extend_indexed_graph(
            spark, arcs_path, overflow_index_path, links_df, f"{output}-full"
        )


def test_ranks_crawl_pages_per_domain_sorted_by_rank(spark, as_if_large, crawl, output):
    rank.rank_crawl_pages(spark, output, crawl, DOMAINS)
    ranks = brute_force.fixed_iteration_pagerank(EX_EDGES)
    expected_order = sorted(ranks, key=lambda page: (-ranks[page], page))
    assert [
        line[1:].rpartition(",")[0]
        for line in read_output_lines(f"{output}/ranks/label=ex")
    ] == expected_order
    assert_rows(
        read_ranks(spark, f"{output}/ranks", "page", labelled=True),
        [("ex", *row) for row in ranks.items()],
    )
    assert_rows(
        spark.read.parquet(f"{output}/places").select("place", "page"),
        enumerate(expected_order, 1),
    )


def test_host_ranking_deduplicates_records(spark, output):
    rows = [
        make_record_row(1, make_wat_body("http://a.org/", ["http://b.org/"] * 2)),
        make_record_row(2, b""),
    ] * 2
    assert rank.rank_crawl_hosts(make_records_df(spark, *rows), output) == {
        "records_in": 2,
        "host_exceptions": 1,
    }
    assert [line[:10] for line in read_output_lines(f"{output}/ranks")] == [
        "(b.org,0.2",
        "(a.org,0.1",
    ]


def test_host_ranking_supports_fixed_iterations(spark, output):
    records_df = make_records_df(
        spark, make_record_row(1, make_wat_body("http://a.org/", ["http://b.org/"]))
    )
    rank.rank_crawl_hosts(records_df, output, iterations=1)
    assert read_output_lines(f"{output}/ranks") == ["(b.org,1.0)"]


def test_ranks_edge_file(spark, tmp_path, output):
    edges_path = _write_text_files(
        tmp_path / "edges", one="a b\nb a\nc a\n", two="d a\na d\na d again\nlonely\n"
    )
    assert rank.rank_edge_file(spark, edges_path, output) == {"ranked": 3}
    expected = [("a", 2.107029375), ("b", 0.66833796875), ("d", 0.66833796875)]
    assert_rows(read_ranks(spark, f"{output}/ranks", "page"), expected)


def test_ranks_exported_graph_with_vertex_names(spark, tmp_path, output):
    edge_files.export_indexed_graph(
        spark, _write_text_files(tmp_path / "edges", one="b a\nb a\n b\nb c\n"), output
    )
    assert sorted(read_output_lines(f"{output}/index")) == [
        "\t0",
        "a\t1",
        "b\t2",
        "c\t3",
    ]
    assert sorted(read_output_lines(f"{output}/arcs")) == ["0\t2", "2\t1", "2\t3"]

    Path(output, "arcs", "extra.txt").write_text("# comment\n1 x\n")
    input_paths = (f"{output}/arcs", f"{output}/index")
    rank_output = str(tmp_path / "ranked")
    with pytest.raises(BadLineError):
        rank.rank_indexed_graph(spark, *input_paths, rank_output, strict=True)
    assert rank.rank_indexed_graph(spark, *input_paths, rank_output) == {
        "ranked": 4,
        "bad_lines": 1,
    }
    expected = brute_force.converged_pagerank([("", "b"), ("b", "a"), ("b", "c")])
    assert_rows(read_ranks(spark, f"{rank_output}/ranks", "name"), expected.items())
    assert_rows(
        spark.read.parquet(f"{rank_output}/quarantine").drop("file_name"),
        [("arcs", "1 x")],
    )


def test_merge_edge_files_sorts_output_and_is_idempotent(
    spark, as_if_large, tmp_path, output
):
    lines = [f"{src}\t{dst}" for src, dst in random_graph(8)]
    edges_path = _write_text_files(
        tmp_path / "edges", one="\n".join([*lines, " x", " x"]), two=" x\n"
    )
    edge_files.merge_edge_files(spark, edges_path, output)
    edge_files.merge_edge_files(spark, f"{output}/edges", f"{output}-again")
    assert len(list(Path(output, "edges").glob("part-*"))) > 1
    assert (
        read_output_lines(f"{output}/edges")
        == read_output_lines(f"{output}-again/edges")
        == sorted({"\tx", *lines})
    )
    assert_rows(
        spark.read.parquet(f"{output}/provenance").filter("dst = 'x'"),
        [("", "x", 3, 2, 0)],
    )


def test_routes_edges_to_every_domain_matching_source(spark, tmp_path, output):
    edges_path = _write_text_files(
        tmp_path / "edges", one="ex.com/ex.org a\nex.com/ex.org a\nnone ex.com\n"
    )
    assert edge_files.route_edge_files(
        spark, edges_path, output, ["ex.com", "ex.org"], full_names=True
    ) == {"edges": 2}
    assert (
        read_output_lines(f"{output}/edges/label=ex.com")
        == read_output_lines(f"{output}/edges/label=ex.org")
        == ["ex.com/ex.org\ta"]
    )


def test_resumed_ranking_matches_uninterrupted_run(spark, output):
    rows = random_graph(9)
    arcs_df = frame(spark, rows)
    assert rank.rank_resumably(arcs_df, output, 1e-3, max_steps=3) == {
        "steps": 3,
        "finished": False,
    }
    state = VersionedTable(spark, f"{output}/state")
    state.stage(state.read())
    with pytest.raises(ValueError, match="begun with other"):
        rank.rank_resumably(frame(spark, rows[1:]), output, 1e-3)
    assert rank.rank_resumably(arcs_df, output, 1e-3) == rank.rank_resumably(
        arcs_df, output, 1e-3
    )
    assert_rows(
        VersionedTable(spark, f"{output}/ranks").read(),
        brute_force.converged_pagerank(rows, 1e-3).items(),
    )


def test_cli_runs_predefined_query_by_name(spark, tmp_path, output):
    frame(spark, [(1, 2), (1, 2), (2, 2)]).write.parquet(
        str(tmp_path / "page_arcs.parquet")
    )
    cli.main(
        [
            "query",
            "--name",
            "vertex_degrees",
            "--data-dir",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output), [(1, 2, 0, 1, 0), (2, 1, 3, 1, 2)])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out
