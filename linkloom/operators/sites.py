"""Site-level analysis of a numeric page graph. ``index`` is always ``(page_id, page_name)``, one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import canonicalize_page_name, page_host, is_same_site
from linkloom.operators.floods import distances
from linkloom.operators.graph import (
    to_bidirectional_edges,
    drop_self_links,
    edge_counts,
    out_degrees,
)
from linkloom.operators.ordering import number_rows, rank_order, top_per_group
from linkloom.operators.pagerank import pagerank_converged
from linkloom.operators.skew import HotKeys, attach_ends, find_hot_vertices, salted_join
from linkloom.runtime.scratch import materialize, snapshot, tidy
from linkloom.runtime.session import scaled_parallelism


def with_host(index: DataFrame) -> DataFrame:
    """Add each page's ``host``."""
    return index.withColumn("host", page_host(F.col("page_name")))


def _get_page_hosts(index: DataFrame) -> DataFrame:
    return with_host(index).select(F.col("page_id").alias("id"), "host")


def _links_with_hosts(
    arcs: DataFrame, index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return ``(src, dst, weight, src_host, dst_host)`` without self-links, counting duplicates before the joins."""
    return attach_ends(
        edge_counts(drop_self_links(arcs)),
        _get_page_hosts(index),
        how,
        find_hot_vertices(arcs),
    )


def _is_home_page() -> Column:
    return ~F.col("page_name").contains("/")


def collapse_to_hosts(arcs: DataFrame, index: DataFrame) -> DataFrame:
    """Count the arcs and the distinct source and target pages for each pair of hosts on different sites."""
    cross_site_links = _links_with_hosts(arcs, index).filter(
        ~is_same_site(F.col("src_host"), F.col("dst_host"))
    )
    return cross_site_links.groupBy("src_host", "dst_host").agg(
        F.sum("weight").alias("arc_count"),
        F.count_distinct("src").alias("linking_pages"),
        F.count_distinct("dst").alias("linked_pages"),
    )


def estimate_referrers(
    arcs: DataFrame, index: DataFrame, precision: int = 13
) -> DataFrame:
    """Count arcs from other hosts per ``host``, with HyperLogLog estimates of the referring pages and hosts."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), precision))

    external_links = _links_with_hosts(arcs, index).filter(
        F.col("src_host") != F.col("dst_host")
    )
    return external_links.groupBy(F.col("dst_host").alias("host")).agg(
        F.sum("weight").alias("arc_count"),
        estimate_distinct("src").alias("referring_pages"),
        estimate_distinct("src_host").alias("referring_hosts"),
    )


def find_orphan_pages(arcs: DataFrame, index: DataFrame) -> DataFrame:
    """Return non-home pages that no other page on the same host links to, with their ``outside_sources`` count."""
    links = _links_with_hosts(arcs, index, "left")
    inlink_counts = links.groupBy(F.col("dst").alias("page_id")).agg(
        F.count("*").alias("outside_sources"),
        F.count_if(F.col("src_host") == F.col("dst_host")).alias("own_sources"),
    )
    pages = (
        with_host(index).filter(~_is_home_page()).join(inlink_counts, "page_id", "left")
    )
    return (
        pages.fillna(0, ["outside_sources", "own_sources"])
        .filter(F.col("own_sources") == 0)
        .drop("own_sources")
    )


def click_depths(arcs: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(page_id, host, depth)``: the shortest same-host distance from a home page, or null if unreachable."""
    links = _links_with_hosts(arcs, index)
    internal_links = materialize(
        links.filter(F.col("src_host") == F.col("dst_host")).select("src", "dst")
    )
    home_pages = index.filter(_is_home_page()).select(F.col("page_id").alias("id"))
    depths = distances(internal_links, home_pages).toDF("page_id", "depth")
    return (
        with_host(index)
        .join(depths, "page_id", "left")
        .select("page_id", "host", "depth")
    )


def top_pages_per_host(ranks: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest-ranked indexed pages of each host, with their ``place``."""
    ranked_pages = with_host(index).join(
        ranks.withColumnRenamed("id", "page_id"), "page_id"
    )
    return top_per_group(ranked_pages, ["host"], rank_order("page_id"), k)


def host_rank_rollup(ranks: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate page counts, total and maximum rank, and share of all rank (indexed or not) per ``host``."""
    global_total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    host_total = F.coalesce(F.sum("rank"), F.lit(0.0))
    return (
        _get_page_hosts(index)
        .join(ranks, "id", "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("page_count"),
            F.count("rank").alias("ranked_pages"),
            host_total.alias("total_rank"),
            F.max("rank").alias("max_rank"),
            (host_total / global_total).alias("rank_share"),
        )
    )


@tidy
def rank_balance(arcs: DataFrame, index: DataFrame) -> DataFrame:
    """Break down converged rank per ``host`` into ``kept``, ``exported`` and ``lost`` at dangling pages.

    ``imported`` is the rank received from pages outside the host. All four are measured before damping, so the
    first three sum to the host's rank. Pages without an index entry count as external to every host.
    """
    ranks = pagerank_converged(arcs)
    page_hosts = snapshot(_get_page_hosts(index))
    host_ids = number_rows(
        page_hosts.df.select("host").dropna().distinct(), ["host"], "number"
    )
    page_host_ids = materialize(
        salted_join(page_hosts, host_ids, ["host"], "left").select("id", "number")
    )
    pages = materialize(
        ranks.join(out_degrees(arcs), "id", "left").join(page_host_ids, "id", "left")
    )
    dangling_ranks = pages.filter(F.col("out_degree").isNull()).select(
        "number", F.lit("lost"), "rank"
    )

    # Shuffle each arc as just two numeric ids: attach contributions last, and join host names only to the totals.
    arcs_to_hosts = salted_join(
        arcs.select("src", "dst").dropna(),
        page_host_ids.toDF("dst", "target"),
        ["dst"],
        "left",
    )
    flows = HotKeys.find(arcs, ["src"]).join(
        arcs_to_hosts.drop("dst"), pages.withColumnRenamed("id", "src")
    )
    host_flows = flows.select("number", "target", F.col("rank") / F.col("out_degree"))
    bidirectional = to_bidirectional_edges(host_flows.toDF("src", "dst", "amount"))
    is_internal = F.col("src").eqNullSafe(F.col("dst"))
    is_outgoing = F.col("forward")
    category = (
        F.when(is_internal, F.when(is_outgoing, "kept"))
        .when(is_outgoing, "exported")
        .otherwise("imported")
    )
    categorized = (
        bidirectional.select("src", category, "amount")
        .union(dangling_ranks)
        .toDF("number", "item", "amount")
        .dropna()
    )
    categories = ["kept", "exported", "lost", "imported"]
    totals = (
        F.sum(F.when(F.col("item") == name, F.col("amount")).otherwise(0.0)).alias(name)
        for name in categories
    )
    with scaled_parallelism(arcs.sparkSession, arcs.count()):
        return materialize(
            categorized.groupBy("number")
            .agg(*totals)
            .join(host_ids, "number")
            .select("host", *categories)
        )


def split_ranks(ranks: DataFrame, index: DataFrame) -> DataFrame:
    """Return pages ranked under multiple variants of the same canonical name, with their combined rank."""
    ranked_pages = index.join(ranks.withColumnRenamed("id", "page_id"), "page_id")
    variants = ranked_pages.groupBy(
        canonicalize_page_name(F.col("page_name")).alias("canonical_name")
    ).agg(
        F.count_distinct("page_name").alias("variants"),
        F.min("page_id").alias("first_page_id"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )
    return variants.filter(F.col("variants") > 1)


def sample_sites(
    arcs: DataFrame, index: DataFrame, fraction: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """Return the arcs and index of the hosts whose MD5 falls in the lowest ``fraction`` of the hash range.

    Inclusion depends only on the host name, so the sample is deterministic and only grows as data is added.
    """
    digest = F.conv(
        F.substring(F.md5(page_host(F.col("page_name"))), 1, 8), 16, 10
    ).cast("long")
    sampled = index.filter(digest < fraction * 16**8)
    return (
        attach_ends(
            arcs, sampled.select(F.col("page_id").alias("id")), "left_semi"
        ).select("src", "dst"),
        sampled,
    )
