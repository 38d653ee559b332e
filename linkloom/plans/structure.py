"""Structural queries on the numeric page graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import edge_files
from linkloom.operators import components, graph, sites
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import read_indexed_graph, read_table
from linkloom.sources.text import read_arcs


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in- and out-degree, with and without duplicate arcs."""
    return graph.vertex_degrees(read_table(spark, data_dir, "page_arcs")).drop(
        "self_loops"
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for profiling the graph before ranking."""
    return graph.graph_summary(read_table(spark, data_dir, "page_arcs"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in- and out-degree distributions and their cumulative tail shares."""
    return graph.degree_distribution(read_table(spark, data_dir, "page_arcs"))


def collapse_to_host_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-site links into a weighted host graph."""
    return sites.collapse_to_hosts(*read_indexed_graph(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with no inbound links from other pages on the same site."""
    return sites.find_orphan_pages(*read_indexed_graph(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its site's home page."""
    return sites.click_depths(*read_indexed_graph(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(read_table(spark, data_dir, "page_arcs"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(read_table(spark, data_dir, "page_arcs"))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by bow-tie region: core, in, out, attached or disconnected."""
    return components.bow_tie_regions(read_table(spark, data_dir, "page_arcs"))


def sample_indexed_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subgraph for a 25% sample of sites, then read it back and return its arc counts."""
    output = output or new_scratch_path(spark)
    edge_files.sample_indexed_graph(
        *read_indexed_graph(spark, data_dir), output, share=0.25
    )
    return graph.edge_counts(
        read_arcs(spark, f"{output}/arcs", strict=False), "arc_count"
    )
