"""Jobs that merge, partition by domain, index and sample graph files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import WHITESPACE, escape_separators
from linkloom.operators.domains import (
    Domains,
    with_domain_labels,
    route_by_domain,
    validate_labels,
)
from linkloom.operators.graph import encode_graph, extend_index
from linkloom.operators.ordering import sorted_and_numbered
from linkloom.operators.sites import sample_sites
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import cleaned_up, materialize
from linkloom.sinks.text import write_edges, write_edges_by_domain, write_index
from linkloom.sources.text import (
    bad_lines,
    select_valid_lines,
    parse_arc_lines,
    parse_edge_lines,
    parse_index_lines,
    read_edges,
    read_lines,
)


@cleaned_up()
def merge_edge_files(spark: SparkSession, edges: str, output: str) -> Report:
    """Merge edge files into a sorted, deduplicated ``edges`` list, with line and file counts in ``provenance``."""
    files.require_new_output(spark, output)
    lines = select_valid_lines(
        parse_edge_lines(read_lines(spark, edges)), "src", "dst", "file_name"
    )
    merged_edges = lines.groupBy("src", "dst").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
    )
    with sorted_and_numbered(
        merged_edges, ["src", "dst"], "line_pos"
    ) as numbered_edges:
        numbered_edges.write.parquet(f"{output}/provenance")
        return write_report(
            spark, output, {"edges": write_edges(numbered_edges, f"{output}/edges")}
        )


@cleaned_up()
def route_edge_files(
    spark: SparkSession,
    edges: str,
    output: str,
    domains: Domains,
    full_names: bool = False,
) -> Report:
    """Partition distinct edges into ``edges/label=<label>`` by the domains their source URL contains."""
    validate_labels(domains, full_names)
    files.require_new_output(spark, output)
    labelled_edges = with_domain_labels(
        route_by_domain(read_edges(spark, edges), domains), full_names
    )
    return write_report(
        spark,
        output,
        {"edges": write_edges_by_domain(labelled_edges.distinct(), f"{output}/edges")},
    )


def load_indexed_graph(
    spark: SparkSession,
    arcs: str,
    index: str,
    quarantine_path: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load a graph's arcs and index from text files. Quarantine malformed lines, or raise if ``strict`` is set."""
    arc_lines = parse_arc_lines(read_lines(spark, arcs), strict)
    index_lines = parse_index_lines(read_lines(spark, index), strict)
    bad_arcs, bad_entries = (
        bad_lines(lines).select(
            F.lit(input_name).alias("input"), "file_name", "line_text"
        )
        for input_name, lines in (("arcs", arc_lines), ("index", index_lines))
    )
    bad_arcs.union(bad_entries).write.parquet(quarantine_path)
    return select_valid_lines(arc_lines, "src", "dst"), select_valid_lines(
        index_lines, "id", "name"
    )


def _write_indexed_graph(arcs: DataFrame, index: DataFrame, output: str) -> Report:
    report = {
        "index_entries": write_index(index, f"{output}/index"),
        "arcs": write_edges(arcs, f"{output}/arcs"),
    }
    return write_report(arcs.sparkSession, output, report)


@cleaned_up()
def export_indexed_graph(spark: SparkSession, edges: str, output: str) -> Report:
    """Convert URL edge files into numeric ``arcs`` and an ``index`` with IDs assigned in name order."""
    files.require_new_output(spark, output)
    return _write_indexed_graph(*encode_graph(read_edges(spark, edges)), output)


@cleaned_up()
def extend_indexed_graph(
    spark: SparkSession, arcs: str, index: str, links: DataFrame, output: str
) -> Report:
    """Write a graph's ``arcs`` and ``index`` with new links added, preserving IDs as join keys for stored ranks.

    Whitespace in names is percent-encoded. The ``links`` table records each distinct link's IDs and whether
    it is new. Malformed lines in the existing files are written to ``quarantine``.
    """
    files.require_new_output(spark, output)
    existing_arcs, existing_index = map(
        materialize, load_indexed_graph(spark, arcs, index, f"{output}/quarantine")
    )
    escaped_links = links.select(
        *(
            escape_separators(F.col(column), WHITESPACE).alias(column)
            for column in ("src", "dst")
        )
    )
    encoded_links, new_entries = extend_index(
        existing_arcs, existing_index, escaped_links
    )
    encoded_links.withColumnsRenamed(
        {"src": "src_host", "dst": "dst_host"}
    ).write.parquet(f"{output}/links")
    new_arcs = (
        spark.read.parquet(f"{output}/links")
        .filter("is_new")
        .select("src_id", "dst_id")
    )
    return _write_indexed_graph(
        existing_arcs.union(new_arcs), existing_index.unionByName(new_entries), output
    )


def sample_indexed_graph(
    arcs: DataFrame, index: DataFrame, output: str, share: float = 0.25
) -> Report:
    """Write a deterministic sample of whole sites as ``arcs`` and ``index`` files for trial runs."""
    files.require_new_output(arcs.sparkSession, output)
    sampled_arcs, sampled_index = sample_sites(arcs, index, share)
    return _write_indexed_graph(
        sampled_arcs,
        sampled_index.select("page_id", "page_name").toDF("id", "name"),
        output,
    )
