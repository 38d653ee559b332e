"""Fetch history analysis: latest fetches, changes between crawls, broken links and the crawl frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.dates import SECONDS_PER_DAY
from linkloom.functions.urls import page_key
from linkloom.operators.domains import Domains
from linkloom.operators.host_links import classify_host_links
from linkloom.operators.ordering import (
    first_per_group,
    number_rows,
    with_rank_positions,
)
from linkloom.operators.page_links import classify_page_links, page_graph
from linkloom.operators.pagerank import pagerank_converged
from linkloom.operators.records import is_anchor
from linkloom.operators.skew import HotKeys, salted_join
from linkloom.runtime.scratch import materialize, tidy


def get_latest_fetches(fetches: DataFrame, key: str) -> DataFrame:
    """Return the latest row per ``key`` by ``fetched_at`` (null is oldest), breaking ties by highest ``record_id``."""
    return first_per_group(
        fetches, [key], [F.desc_nulls_last("fetched_at"), F.desc("record_id")]
    )


def filter_newer_fetches(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return incoming rows that are new or supersede the existing fetch; both inputs must be unique on ``key``."""
    version = F.struct("fetched_at", "record_id")
    existing_versions = existing.select(key, version.alias("_stored"))
    is_newer = F.col("_stored").isNull() | (version > F.col("_stored"))
    return (
        incoming.join(existing_versions, key, "left").filter(is_newer).drop("_stored")
    )


def find_broken_links(pages: DataFrame, domains: Domains) -> DataFrame:
    """Return links whose target has an HTTP status of 400 or higher, using the latest fetch of both pages."""
    fetches = classify_page_links(pages, domains).filter(F.col("src").isNotNull())
    projected = fetches.select(
        "src",
        "record_id",
        "fetched_at",
        "http_status",
        F.array_distinct("targets").alias("targets"),
    )
    latest_fetches = materialize(get_latest_fetches(projected, "src"))
    failed_targets = latest_fetches.filter(F.col("http_status") >= 400).select(
        F.col("src").alias("dst"),
        "http_status",
        F.col("fetched_at").alias("checked_at"),
    )
    links = latest_fetches.select("src", F.explode("targets").alias("dst"))
    return salted_join(links, failed_targets, ["dst"]).select(
        "src", "dst", "http_status", "checked_at"
    )


def link_churn(pages: DataFrame, domains: Domains) -> DataFrame:
    """Count the link targets ``added``, ``removed`` and ``kept`` for each page present in two consecutive crawls.

    Every link is counted under its own crawl and, as the previous state, under the next one. A null
    target is a sentinel for the page itself, so pages without links are compared too.
    """
    crawls = number_rows(pages.select("crawl").distinct(), ["crawl"], "crawl_no")
    next_crawls = crawls.select(
        F.col("crawl").alias("next_crawl"), (F.col("crawl_no") - 1).alias("crawl_no")
    )
    crawl_pairs = materialize(
        crawls.join(next_crawls, "crawl_no", "left").drop("crawl_no")
    )
    fetches = classify_page_links(pages, domains).filter(F.col("key_status") == "ok")
    fetches = HotKeys.find(pages, ["crawl"]).join(
        fetches.select("crawl", "src", "targets"), crawl_pairs
    )

    targets_with_sentinel = F.array_append(
        F.coalesce(F.array_distinct("targets"), F.array()), F.lit(None).cast("string")
    )
    link_presence = (
        fetches.select(
            "src",
            "targets",
            F.posexplode(F.array("crawl", "next_crawl")).alias("age", "crawl"),
        )
        .filter(F.col("crawl").isNotNull())
        .select(
            "crawl",
            F.col("src").alias("page"),
            "age",
            F.explode(targets_with_sentinel).alias("dst"),
        )
        .groupBy("crawl", "page", "dst")
        .agg((F.min("age") == 0).alias("now"), (F.max("age") == 1).alias("before"))
    )
    in_current = F.col("now")
    in_previous = F.col("before")
    is_link = F.col("dst").isNotNull()
    churn = link_presence.groupBy("crawl", "page").agg(
        F.count_if(is_link & ~in_previous).alias("added"),
        F.count_if(is_link & ~in_current).alias("removed"),
        F.count_if(is_link & in_current & in_previous).alias("kept"),
        F.bool_or(in_current & in_previous).alias("in_both"),
    )
    return churn.filter("in_both").drop("in_both")


def change_rates(pages: DataFrame) -> DataFrame:
    """Return ``revisits``, anchor set ``changes`` and ``changes_per_day`` for each page fetched more than once.

    A revisit shows only whether the page changed, not how often. The rate corrects for this with the Cho and
    Garcia-Molina estimator, and is null if no time has elapsed. Fetches without a timestamp or link list are excluded.
    """
    anchors = F.filter("links", lambda link: is_anchor(link["path"], link["url"]))
    content_hash = F.xxhash64(F.sort_array(F.array_distinct(anchors["url"])))
    fetches = pages.filter(F.col("links").isNotNull()).select(
        page_key(F.col("page_url")).alias("page"),
        "fetched_at",
        "record_id",
        content_hash.alias("content"),
    )
    visits = number_rows(
        materialize(fetches.dropna()), ["fetched_at", "record_id"], "visit", by=["page"]
    )

    # Each fetch ends one interval and starts the next, which pairs consecutive fetches without a per-page window.
    fetched_micros = F.unix_micros("fetched_at")
    intervals = (
        visits.withColumn("interval", F.explode(F.array("visit", F.col("visit") + 1)))
        .groupBy("page", "interval")
        .agg(
            F.count("*"),
            F.min("content") != F.max("content"),
            F.max(fetched_micros) - F.min(fetched_micros),
        )
        .toDF("page", "interval", "ends", "changed", "micros")
        .filter(F.col("ends") == 2)
    )
    revisits = F.count("*")
    changes = F.count_if("changed")
    days = F.sum("micros") / (SECONDS_PER_DAY * 1e6)
    rate = F.try_divide(
        revisits * F.log((revisits + 0.5) / (revisits - changes + 0.5)), days
    )
    return intervals.groupBy("page").agg(
        revisits.alias("revisits"),
        changes.alias("changes"),
        rate.alias("changes_per_day"),
    )


@tidy
def link_periods(pages: DataFrame) -> DataFrame:
    """Return ``(page, dst_host, valid_from, valid_to, fetch_count)`` per run of consecutive fetches linking to a host.

    Uses only timestamped fetches with status 200, keeping the highest ``record_id`` per page and timestamp. A period
    ends at the next fetch, if any. ``visit - sighting`` is constant within a run (gaps and islands).
    """
    fetches = classify_host_links(pages.filter(F.col("http_status") == 200)).select(
        page_key(F.col("page_url")).alias("page"),
        "fetched_at",
        "record_id",
        "target_hosts",
    )
    dedup_keys = ["page", "fetched_at"]
    deduplicated = first_per_group(
        fetches.dropna(subset=dedup_keys), dedup_keys, [F.desc("record_id")]
    )
    visits = materialize(
        number_rows(materialize(deduplicated), ["fetched_at"], "visit", by=["page"])
    )
    links = visits.select(
        "page",
        F.explode(F.array_distinct("target_hosts")).alias("dst_host"),
        "visit",
        "fetched_at",
    )
    numbered_links = number_rows(links, ["visit"], "sighting", by=["page", "dst_host"])
    runs = numbered_links.groupBy(
        "page", "dst_host", F.col("visit") - F.col("sighting")
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        (F.max("visit") + 1).alias("visit"),
        F.count("*").alias("fetch_count"),
    )
    periods = runs.join(
        visits.select("page", "visit", F.col("fetched_at").alias("valid_to")),
        ["page", "visit"],
        "left",
    )
    return periods.select("page", "dst_host", "valid_from", "valid_to", "fetch_count")


def crawl_frontier(pages: DataFrame, domains: Domains) -> DataFrame:
    """Return each domain's linked but unfetched pages with their PageRank, linking page count and rank position."""
    edges = materialize(page_graph(pages, domains))
    inlink_counts = edges.groupBy("domain", F.col("dst").alias("id")).agg(
        F.count("*").alias("linking_pages")
    )
    fetched = pages.select(page_key(F.col("page_url")).alias("id")).distinct()
    unfetched = inlink_counts.join(fetched, "id", "left_anti")
    ranked = materialize(
        pagerank_converged(edges, by=["domain"]).join(unfetched, ["domain", "id"])
    )
    return with_rank_positions(ranked, by=["domain"]).withColumnRenamed("id", "page")
