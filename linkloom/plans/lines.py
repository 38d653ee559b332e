"""Queries on line-delimited graph text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import audits, graph
from linkloom.sources.tables import read_numeric_arcs, read_table, read_url_edges
from linkloom.sources.text import (
    select_valid_lines,
    parse_arc_lines,
    parse_edge_lines,
    parse_index_lines,
)


def read_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL-pair line into an edge, or flag it as dropped."""
    return parse_edge_lines(read_table(spark, data_dir, "edge_lines")).select(
        "line_id", "status", "src", "dst"
    )


def read_arc_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each line of the numeric arc file into an arc, or flag it as skipped or bad."""
    return parse_arc_lines(read_table(spark, data_dir, "arc_lines"), strict).select(
        "line_id", "status", "src", "dst"
    )


def read_index_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each line of the index file into an entry, or flag it as bad."""
    parsed = parse_index_lines(read_table(spark, data_dir, "index_lines"), strict)
    return parsed.select("line_id", "status", "id", "name")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted, deduplicated adjacency list for each source page."""
    return graph.adjacency(read_url_edges(spark, data_dir))


def adjacency_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists in chunks of at most 100 targets, bounding row size for any out-degree."""
    return graph.adjacency_chunks(read_url_edges(spark, data_dir), chunk_size=100)


def index_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that would be silently dropped or duplicated when joining ranks to names."""
    entries = select_valid_lines(read_index_lines(spark, data_dir), "id", "name")
    return audits.audit_index(read_numeric_arcs(spark, data_dir), entries)
