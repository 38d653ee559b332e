"""Streaming jobs over fetched pages and their outgoing links."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.domains import Domains
from linkloom.operators.host_links import explode_host_edges, classify_host_links
from linkloom.operators.page_links import classify_page_links
from linkloom.sinks.tables import KeyedTable
from linkloom.sources.tables import FETCHES
from linkloom.streaming.feeds import FileStreamSource, start_upsert_query
from linkloom.streaming.successions import latest_row_changelog


def current_edge_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_current_host_graph`."""
    return KeyedTable(
        spark,
        f"{output}/edges",
        ["src", "dst"],
        "src string, dst string, url_count long",
    )


def start_current_host_graph(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> StreamingQuery:
    """Maintain the host graph from each URL's latest fetch, retracting links that a recrawl no longer finds.

    The state store holds both the latest fetches and the counts, so batches need no lookups in the stored graph.
    """
    pages = feed.read(spark, FETCHES).filter(F.col("page_url").isNotNull())
    fetches = classify_host_links(pages).withColumn(
        "target_hosts", F.array_distinct("target_hosts")
    )
    order_by = [F.unix_micros("fetched_at"), F.col("record_id")]
    changes = explode_host_edges(
        latest_row_changelog(fetches, ["page_url"], order_by, ["host", "target_hosts"]),
        "change",
    )
    counts = changes.groupBy("src", "dst").agg(F.sum("change").alias("url_count"))
    return start_upsert_query(
        counts, feed, output, current_edge_table, delete_where=F.col("url_count") == 0
    )


def frontier_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_crawl_frontier`."""
    schema = "page string, first_linked_at timestamp, first_fetched_at timestamp, pending boolean"
    return KeyedTable(spark, f"{output}/frontier", ["page"], schema)


def start_crawl_frontier(
    spark: SparkSession, feed: FileStreamSource, output: str, domains: Domains
) -> StreamingQuery:
    """Track when each linked page was first linked and first fetched, and whether its fetch is still pending.

    Links and fetches are both treated as page events. Aggregating them keeps one state row per page,
    whereas a stream-stream join would retain every event.
    """
    classified = classify_page_links(feed.read(spark, FETCHES), domains).filter(
        F.col("src").isNotNull()
    )
    src_and_targets = F.array_prepend(F.coalesce("targets", F.array()), F.col("src"))
    is_fetch = F.col("pos") == 0
    pages = (
        classified.select(
            "fetched_at", F.posexplode(src_and_targets).alias("pos", "page")
        )
        .groupBy("page")
        .agg(
            F.min(F.when(~is_fetch, F.col("fetched_at"))).alias("first_linked_at"),
            F.min(F.when(is_fetch, F.col("fetched_at"))).alias("first_fetched_at"),
            F.bool_and(~is_fetch).alias("pending"),
            F.bool_or(~is_fetch).alias("is_linked"),
        )
    )
    return start_upsert_query(
        pages.filter("is_linked").drop("is_linked"), feed, output, frontier_table
    )
