"""Schemas and readers for the Parquet tables in a crawl data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.domains import Domains, build_domain_list
from linkloom.sources.text import select_valid_lines, parse_arc_lines, parse_edge_lines

_FETCH = "record_id long, crawl string, fetched_at timestamp, page_url string, http_status int"
FETCHES = f"{_FETCH}, links array<struct<path: string, url: string>>"

SCHEMAS = {
    "crawl_domains": "domain_no long, domain_name string",
    "crawl_manifest": "line_no long, archive_path string",
    "wat_archives": "archive_path string, archive_bytes binary",
    "wat_records": (
        "record_id long, file_name string, record_no long, fetched_at timestamp, "
        "content_type string, payload binary"
    ),
    "wat_pages": f"{_FETCH}, links array<struct<path: string, url: string, text: string>>",
    "edge_lines": "line_id long, file_name string, line_text string",
    "arc_lines": "line_id long, line_text string",
    "index_lines": "line_id long, line_text string",
    "page_arcs": "src long, dst long",
    "page_index": "page_id long, page_name string",
    "host_links": "src_host string, dst_host string, seen_at timestamp",
    "host_labels": "host string, is_spam boolean, fold string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_domains(spark: SparkSession, data_dir: str) -> Domains:
    """Read the selected crawl domains in list order."""
    return build_domain_list(
        read_table(spark, data_dir, "crawl_domains").withColumnRenamed(
            "domain_name", "domain"
        )
    )


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fetched pages without anchor text, which Spark would not prune from the nested link arrays."""
    return spark.read.schema(FETCHES).parquet(f"{data_dir}/wat_pages.parquet")


def read_host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read host link events as ``(src, dst, seen_at)``, the column names that graph operators expect."""
    return read_table(spark, data_dir, "host_links").toDF("src", "dst", "seen_at")


def read_indexed_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the page graph's arc and index tables."""
    return read_table(spark, data_dir, "page_arcs"), read_table(
        spark, data_dir, "page_index"
    )


def read_url_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse URL edges from the ``edge_lines`` table, keeping duplicates."""
    return select_valid_lines(
        parse_edge_lines(read_table(spark, data_dir, "edge_lines")), "src", "dst"
    )


def read_numeric_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric arcs from the ``arc_lines`` table, keeping duplicates."""
    return select_valid_lines(
        parse_arc_lines(read_table(spark, data_dir, "arc_lines")), "src", "dst"
    )
