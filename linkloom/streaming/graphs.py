"""Streaming jobs that incrementally build a stored graph from incoming archives or edge files."""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.domains import Domains, with_domains
from linkloom.operators.page_links import classify_page_links
from linkloom.operators.pagerank import ITERATIONS, pagerank_fixed
from linkloom.operators.records import parse_wat
from linkloom.runtime import files
from linkloom.runtime.scratch import cleaned_up
from linkloom.sinks.tables import VersionedTable
from linkloom.sources.archives import list_archives, scan_archive_partitions
from linkloom.sources.text import select_valid_lines, parse_edge_lines
from linkloom.streaming.feeds import (
    FileStreamSource,
    is_batch_pending,
    start_foreach_batch,
)
from linkloom.streaming.repeats import new_rows

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"
_BATCHES_PER_LISTING = 100


def page_graph_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the edge table of :func:`start_archive_page_graphs`, partitioned by domain."""
    return VersionedTable(
        spark,
        f"{output}/edges",
        "domain string, src string, dst string",
        partition_by=["domain"],
    )


def bad_archive_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of archives that :func:`start_archive_page_graphs` could not read completely."""
    return VersionedTable(spark, f"{output}/bad_archives", "archive_path string")


def _build_skipped_files_source(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> FileStreamSource:
    """Build a separate source listing the files that Spark skips: empty, or prefixed with ``_`` or ``.``.

    A file is listed again if its size has changed, in case it was still being written.
    """
    table = VersionedTable(spark, f"{output}/overlooked", compact_after=sys.maxsize)
    with cleaned_up():
        archives = list_archives(spark, feed.folder)
        table.append_new(
            archives.filter(
                (F.col("file_bytes") == 0)
                | F.col("archive_path").rlike(_HIDDEN_PATH_PATTERN)
            )
        )
    return replace(feed, folder=f"{table.path}/data")


def start_archive_page_graphs(
    spark: SparkSession, feed: FileStreamSource, output: str, domains: Domains
) -> StreamingQuery:
    """Deduplicate the page edges in incoming archives and append them to each domain's graph.

    The file source provides only paths; tasks stream the archive contents directly. Edges and
    bad-archive rows share one stream so that each archive is read once. Empty and hidden files
    are listed at startup and after every 100 batches.
    """
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, feed.folder)) + 2)
    )
    skipped_files = _build_skipped_files_source(spark, feed, output).read(
        spark, "archive_path string"
    )
    archives = skipped_files.union(
        feed.read(spark, _BINARY_FILE_SCHEMA, "binaryFile").select(relative_path)
    )
    classified = classify_page_links(
        parse_wat(scan_archive_partitions(archives, feed.folder)), domains
    )
    bad_archive = F.when(F.col("archive_status") != "ok", F.col("archive_path"))
    edges_and_errors = (
        with_domains(
            classified.select(bad_archive.alias("archive_path"), "src", "targets"),
            "src",
            domains,
        )
        .withColumn("domain", F.explode_outer("domains"))
        .select(
            "archive_path", "domain", "src", F.explode_outer("targets").alias("dst")
        )
        .filter(
            F.col("archive_path").isNotNull()
            | (F.col("domain").isNotNull() & F.col("dst").isNotNull())
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        edges = page_graph_table(batch.sparkSession, output)
        bad_archives = bad_archive_table(batch.sparkSession, output)
        if is_batch_pending(bad_archives, batch_id):
            bad_archives.append(batch.select("archive_path").dropna(), batch=batch_id)
        if is_batch_pending(edges, batch_id):
            edges.append(batch.drop("archive_path").dropna(), batch=batch_id)
        if (batch_id + 1) % _BATCHES_PER_LISTING == 0:
            _build_skipped_files_source(batch.sparkSession, feed, output)

    return start_foreach_batch(new_rows(edges_and_errors), feed, output, write_batch)


def ranking_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the PageRank output table of :func:`start_rank_refresh`."""
    return VersionedTable(spark, f"{output}/ranks", "page string, rank double")


def start_rank_refresh(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    iterations: int = ITERATIONS,
) -> StreamingQuery:
    """Append new edges from incoming files to the ``edges`` table and recompute PageRank after each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        edges = VersionedTable(batch.sparkSession, f"{output}/edges")
        ranking = ranking_table(batch.sparkSession, output)
        if is_batch_pending(edges, batch_id):
            edges.append(batch, batch=batch_id)
        if is_batch_pending(ranking, batch_id):
            ranking.replace(
                pagerank_fixed(edges.read(), iterations).withColumnRenamed(
                    "id", "page"
                ),
                batch=batch_id,
            )

    lines = parse_edge_lines(feed.read(spark, "line_text string", "text"))
    return start_foreach_batch(
        new_rows(select_valid_lines(lines, "src", "dst")), feed, output, write_batch
    )
