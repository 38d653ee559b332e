"""Streaming jobs over host link events. Self-links and events without a timestamp are excluded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.dates import utc_day
from linkloom.operators.ordering import top_per_group
from linkloom.runtime.scratch import materialize
from linkloom.sinks.tables import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.feeds import (
    FileStreamSource,
    is_batch_pending,
    start_foreach_batch,
)


def _read_link_events(spark: SparkSession, feed: FileStreamSource) -> DataFrame:
    links = feed.read(spark, SCHEMAS["host_links"]).toDF("source", "host", "seen_at")
    return links.filter(
        (F.col("source") != F.col("host")) & F.col("seen_at").isNotNull()
    )


def new_backlink_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_new_backlinks`."""
    schema = "host string, seen_day date, new_sources long, total_sources long"
    return KeyedTable(spark, f"{output}/new_backlinks", ["host", "seen_day"], schema)


def _update_first_seen(output: str, batch: DataFrame, batch_id: int) -> None:
    """Count new ``(source, host)`` pairs by first-seen day, backdating known pairs when earlier events arrive.

    The pairs table is committed last, so a replayed batch computes the same changes from it.
    """
    spark = batch.sparkSession
    pair_keys = ["source", "host"]
    pairs_table = KeyedTable(
        spark, f"{output}/pairs", pair_keys, "source string, host string, seen_day date"
    )
    daily_table = new_backlink_table(spark, output)
    if not is_batch_pending(pairs_table, batch_id):
        return
    existing_pairs = pairs_table.read(batch.select(*pair_keys)).withColumnRenamed(
        "seen_day", "known_day"
    )
    first_seen = (
        batch.groupBy(*pair_keys)
        .agg(F.min("seen_day").alias("seen_day"))
        .join(existing_pairs, pair_keys, "left")
    )
    updates = materialize(
        first_seen.filter(
            F.col("known_day").isNull() | (F.col("seen_day") < F.col("known_day"))
        )
    )
    if is_batch_pending(daily_table, batch_id):
        increments = updates.select("host", "seen_day", F.lit(1).alias("new_sources"))
        decrements = updates.dropna(subset="known_day").select(
            "host", "known_day", F.lit(-1)
        )
        existing_counts = daily_table.read(updates.select("host")).select(
            *increments.columns
        )
        per_day = (
            existing_counts.union(increments)
            .union(decrements)
            .groupBy("host", "seen_day")
        )
        counts = per_day.agg(F.sum("new_sources").alias("new_sources"))
        # Window partitions stay small: each host has one row per day, regardless of its source count.
        running_total = F.sum("new_sources").over(
            Window.partitionBy("host").orderBy("seen_day")
        )
        daily_table.merge(
            counts.withColumn("total_sources", running_total),
            delete_where=F.col("new_sources") == 0,
            batch=batch_id,
        )
    pairs_table.merge(updates.drop("known_day"), batch=batch_id)


def start_new_backlinks(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> StreamingQuery:
    """Maintain the count and running total of first-time backlink sources per host and UTC day."""
    events = _read_link_events(spark, feed).select(
        "source", "host", utc_day(F.col("seen_at")).alias("seen_day")
    )
    return start_foreach_batch(
        events, feed, output, partial(_update_first_seen, output)
    )


def window_leader_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_backlink_windows`."""
    schema = "window_start date, place int, host string, link_count long"
    return KeyedTable(spark, f"{output}/leaders", ["window_start", "place"], schema)


def start_backlink_windows(
    spark: SparkSession, feed: FileStreamSource, output: str, days: int = 7, k: int = 20
) -> StreamingQuery:
    """Maintain the top ``k`` hosts by link count in sliding windows of ``days`` days starting at each UTC midnight.

    Counts only increase, so a window's new top hosts come from its previous top hosts and the updated hosts.
    Each state row stores the counts of ``days`` consecutive windows, so an event updates at most two rows.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        table = window_leader_table(updates.sparkSession, output)
        if is_batch_pending(table, batch_id):
            candidates = (
                table.read(updates.select("window_start"))
                .drop("place")
                .unionByName(updates)
            )
            counts = candidates.groupBy("window_start", "host").agg(
                F.max("link_count").alias("link_count")
            )
            top_hosts = top_per_group(
                counts, ["window_start"], [F.desc("link_count"), "host"], k
            )
            table.merge(
                top_hosts.select("window_start", "place", "host", "link_count"),
                batch=batch_id,
            )

    spans = _read_link_events(spark, feed).withColumn(
        "span", F.window("seen_at", f"{2 * days - 1} days", f"{days} days")
    )
    first_day = utc_day(F.col("span.start"))
    day_offset = F.datediff(utc_day(F.col("seen_at")), first_day)
    event_offsets = spans.select(
        first_day.alias("first_day"), "host", day_offset.alias("age")
    )
    window_counts = (
        F.count_if(F.col("age").between(start, start + days - 1))
        for start in range(days)
    )
    counts = event_offsets.groupBy("first_day", "host").agg(
        F.array(*window_counts).alias("counts")
    )
    windows = counts.select("*", F.posexplode("counts")).select(
        F.date_add("first_day", "pos"), "host", "col"
    )
    return start_foreach_batch(
        windows.filter("col > 0").toDF("window_start", "host", "link_count"),
        feed,
        output,
        write_batch,
    )
