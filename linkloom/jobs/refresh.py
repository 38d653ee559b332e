"""Jobs that incrementally update stored graphs and ranks as new crawls arrive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.domains import Domains
from linkloom.operators.exact_ranks import exact_ranks, update_ranks
from linkloom.operators.fetches import get_latest_fetches, filter_newer_fetches
from linkloom.operators.host_links import explode_host_edges, classify_host_links
from linkloom.operators.page_links import classify_page_links
from linkloom.operators.pagerank import ITERATIONS, pagerank_fixed
from linkloom.runtime.reports import Report
from linkloom.runtime.scratch import cleaned_up, materialize, snapshot
from linkloom.sinks.tables import KeyedTable, VersionedTable

OUT_LINKS_SCHEMA = (
    "src string, record_id long, fetched_at timestamp, targets array<string>"
)
HOST_RANKS_SCHEMA = "host string, rank double"
RANK_CHANGES_SCHEMA = (
    "crawl string, host string, action string, old_rank double, new_rank double"
)
CRAWLS_PER_PASS = 64


def iter_crawl_names(pages: DataFrame) -> Iterator[str]:
    """Yield the distinct ``crawl`` values in sorted order, collecting them in bounded batches."""
    names = materialize(pages.select("crawl").distinct())
    remaining = names
    while batch := [
        row.crawl for row in remaining.orderBy("crawl").take(CRAWLS_PER_PASS)
    ]:
        yield from batch
        remaining = names.filter(F.col("crawl") > batch[-1])


def _get_out_links_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/out_links", ["src"], OUT_LINKS_SCHEMA)


@cleaned_up()
def upsert_links(pages: DataFrame, output: str, domains: Domains) -> Report:
    """Upsert fetched pages into the stored page graph. A newer fetch replaces all of a page's out-links.

    The table has one row per page, including pages without links. That row prevents a stale fetch
    from restoring deleted edges, so the merge is idempotent and crawls can arrive in any order.
    """
    table = _get_out_links_table(pages.sparkSession, output)
    fetches = classify_page_links(pages, domains).filter(F.col("key_status") == "ok")
    out_links = fetches.select(
        "src", "record_id", "fetched_at", F.array_distinct("targets").alias("targets")
    )
    incoming = snapshot(get_latest_fetches(out_links, "src"))
    table.merge(
        filter_newer_fetches(incoming.df, table.read(incoming.df.select("src")), "src")
    )
    return {"fetched_pages": incoming.rows, "version": table.version}


def read_stored_links(spark: SparkSession, output: str) -> DataFrame:
    """Return the edges stored by :func:`upsert_links` as ``(src, dst, record_id, fetched_at)``."""
    return (
        _get_out_links_table(spark, output)
        .read()
        .select("src", F.explode("targets").alias("dst"), "record_id", "fetched_at")
    )


def rank_change_log(spark: SparkSession, output: str) -> VersionedTable:
    """Return the change log of inserts, updates and deletes made by :func:`refresh_rank_table`."""
    return VersionedTable(spark, f"{output}/changes", RANK_CHANGES_SCHEMA)


@cleaned_up()
def refresh_rank_table(
    pages: DataFrame, output: str, iterations: int = ITERATIONS
) -> Report:
    """Publish each new crawl's host ranks to the ``ranks`` table and log the changes to ``changes``.

    Crawls are merged in name order. Any crawl at or before the last merged one is skipped, so stale
    ranks never overwrite newer ones. The change log is committed first, so if a run stops between
    the two writes, the retry completes that merge without duplicating log entries.
    """
    spark = pages.sparkSession
    table = VersionedTable(spark, f"{output}/ranks", HOST_RANKS_SCHEMA)
    change_log = rank_change_log(spark, output)
    last_logged = change_log.progress.get("crawl")
    merged_count = 0
    if last_logged is not None:
        is_published = table.progress.get("crawl") == last_logged
        pages = pages.filter(
            F.col("crawl") > last_logged
            if is_published
            else F.col("crawl") >= last_logged
        )

    action = (
        F.when(F.col("old_rank").isNull(), "insert")
        .when(F.col("new_rank").isNull(), "delete")
        .otherwise("update")
    )
    for crawl_batch in batched(iter_crawl_names(pages), CRAWLS_PER_PASS):
        edges = explode_host_edges(
            classify_host_links(pages.filter(F.col("crawl").isin(*crawl_batch))),
            "crawl",
        )
        ranks = pagerank_fixed(edges, iterations, by=["crawl"])
        for crawl in crawl_batch:
            new_ranks = ranks.filter(F.col("crawl") == crawl).select(
                F.col("id").alias("host"), "rank"
            )
            if crawl != last_logged:
                joined = (
                    table.read()
                    .toDF("host", "old_rank")
                    .join(new_ranks.toDF("host", "new_rank"), "host", "full")
                )
                changes = joined.select(
                    F.lit(crawl).alias("crawl"),
                    "host",
                    action.alias("action"),
                    *joined.columns[1:],
                )
                change_log.append(changes, crawl=crawl)
            table.replace(new_ranks, crawl=crawl)
        merged_count += len(crawl_batch)
    return {"merged_crawls": merged_count}


@cleaned_up()
def add_links_and_rerank(links: DataFrame, output: str) -> Report:
    """Append new ``(src, dst)`` links to the ``edges`` table and update the exact ``ranks``.

    The first run computes ranks from scratch; later runs warm-start from the stored ranks.
    """
    spark = links.sparkSession
    edges = VersionedTable(spark, f"{output}/edges")
    ranks = VersionedTable(spark, f"{output}/ranks")
    added_count = edges.append_new(links.select("src", "dst"))
    if ranks.progress.get("edges_version") != edges.version:
        new_ranks = (
            update_ranks(edges.read(), ranks.read())
            if ranks.exists
            else exact_ranks(edges.read())
        )
        ranks.replace(new_ranks, edges_version=edges.version)
    return {"added_edges": added_count, "version": ranks.version}
