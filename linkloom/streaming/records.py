"""Streaming aggregations over raw crawl records, deduplicated by ``record_id`` without a watermark."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.dates import utc_day
from linkloom.operators.counters import records_in
from linkloom.operators.host_links import explode_host_edges, classify_host_links
from linkloom.operators.records import filter_json_records, parse_wat
from linkloom.sinks.tables import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.feeds import FileStreamSource, start_upsert_query
from linkloom.streaming.repeats import first_deliveries


def edge_count_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink table for :func:`start_host_edge_counts`."""
    schema = "src string, dst string, link_count long, first_seen timestamp, last_seen timestamp"
    return KeyedTable(spark, f"{output}/edge_counts", ["src", "dst"], schema)


def start_host_edge_counts(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> StreamingQuery:
    """Start a query that upserts the link count and first and last seen timestamps for each host pair."""
    classified_df = classify_host_links(
        parse_wat(filter_json_records(feed.read(spark, SCHEMAS["wat_records"])))
    )
    with_targets_df = classified_df.filter(F.array_size("target_hosts") > 0).select(
        "record_id", "fetched_at", "host", "target_hosts"
    )
    counts_df = (
        explode_host_edges(first_deliveries(with_targets_df, "record_id"), "fetched_at")
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("link_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return start_upsert_query(counts_df, feed, output, edge_count_table)


def daily_counter_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink table for :func:`start_crawl_counters`."""
    schema = "fetch_day date, records long, records_in long, malformed long, usable long, link_count long"
    return KeyedTable(spark, f"{output}/daily_counters", ["fetch_day"], schema)


def start_crawl_counters(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> StreamingQuery:
    """Start a query that upserts record, parse status and link counts for each UTC fetch day."""
    timestamped_df = feed.read(spark, SCHEMAS["wat_records"]).filter(
        F.col("fetched_at").isNotNull()
    )
    projected_df = parse_wat(timestamped_df).select(
        "record_id",
        utc_day(F.col("fetched_at")).alias("fetch_day"),
        "status",
        F.array_size("links").alias("links"),
    )
    is_usable = F.col("status") == "ok"
    counters_df = (
        first_deliveries(projected_df, "record_id")
        .groupBy("fetch_day")
        .agg(
            F.count("*").alias("records"),
            records_in(),
            F.count_if(F.col("status") == "malformed").alias("malformed"),
            F.count_if(is_usable).alias("usable"),
            F.sum(F.when(is_usable, F.col("links")).otherwise(0)).alias("link_count"),
        )
    )
    return start_upsert_query(counters_df, feed, output, daily_counter_table)
