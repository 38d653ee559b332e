"""Host-to-host links between different sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.functions.text import normalize_link_text
from linkloom.operators.columns import compute_once
from linkloom.operators.graph import edge_counts
from linkloom.operators.ordering import top_per_group
from linkloom.operators.page_links import should_abort_page
from linkloom.operators.records import ANCHOR_PATH, is_incomplete
from linkloom.operators.skew import salted_join
from linkloom.runtime.scratch import snapshot


def _extract_link_hosts(links: Column, src: Column, on_error: str) -> Column:
    if should_abort_page(on_error):
        first_failure = F.array_min(
            F.transform(links, lambda link, pos: F.when(is_incomplete(link), pos))
        )
        links = F.slice(links, 1, F.coalesce(first_failure, F.array_size(links)))
    hosts = F.transform(
        links,
        lambda link: F.when(link["path"] == ANCHOR_PATH, urls.href_host(link["url"])),
    )
    return F.transform(hosts, lambda host: F.when(~urls.is_same_site(src, host), host))


def classify_host_links(pages: DataFrame, on_error: str = "abort_page") -> DataFrame:
    """Extract the external hosts that each page links to, keeping one row per page.

    Adds the page's own ``host``; ``link_hosts``, which is aligned with the links and is null where a
    link has no external host; ``target_hosts``, the same array without nulls; and ``host_exception``,
    which flags a URL too short to have a host.
    """
    url = F.col("page_url")
    too_short = urls.is_too_short_for_host(url)
    classified = compute_once(pages, host=F.when(~too_short, urls.url_host(url)))
    host = F.col("host")
    classified = compute_once(
        classified,
        link_hosts=F.when(
            host != "", _extract_link_hosts(F.col("links"), host, on_error)
        ),
    )
    return classified.withColumns(
        {
            "target_hosts": F.array_compact("link_hosts"),
            "host_exception": F.coalesce(too_short, F.lit(False)),
        }
    )


def explode_host_edges(classified: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``(src, dst)`` and ``columns`` for each cross-site link of classified pages, including duplicates."""
    return classified.select(
        F.col("host").alias("src"), F.explode("target_hosts").alias("dst"), *columns
    )


def host_graph(pages: DataFrame, on_error: str = "abort_page") -> DataFrame:
    """Return the distinct ``(src, dst)`` edges between different sites."""
    return explode_host_edges(classify_host_links(pages, on_error)).distinct()


def host_edge_counts(pages: DataFrame) -> DataFrame:
    """Count the links and the linking pages per ``(src, dst)``.

    Each page's links are concatenated with its distinct targets, so that a single aggregation with
    map-side combining produces both counts.
    """
    classified = classify_host_links(pages).withColumn(
        "_links", F.array_size("target_hosts")
    )
    combined_targets = F.concat("target_hosts", F.array_distinct("target_hosts"))
    exploded = classified.select(
        F.col("host").alias("src"),
        "_links",
        F.posexplode(combined_targets).alias("pos", "dst"),
    )
    is_link = F.col("pos") < F.col("_links")
    return exploded.groupBy("src", "dst").agg(
        F.count_if(is_link).alias("link_count"),
        F.count_if(~is_link).alias("record_count"),
    )


def find_sitewide_links(pages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find ``(src, dst)`` links on at least ``min_share`` of a host's pages, such as template and paid links.

    Pages are deduplicated by page key and count only if fetched with a link list. There is no
    minimum host size; ``host_pages`` gives the sample size.
    """
    classified = classify_host_links(pages).filter(F.col("target_hosts").isNotNull())
    classified = compute_once(classified, page=urls.page_key(F.col("page_url"))).filter(
        F.col("page").isNotNull()
    )
    # A null sentinel target represents the page itself, so the same aggregation also counts each host's pages.
    with_sentinel = classified.withColumn(
        "target_hosts", F.array_append("target_hosts", F.lit(None).cast("string"))
    )
    counts = snapshot(
        edge_counts(
            explode_host_edges(with_sentinel, "page").distinct(), "linking_pages"
        )
    )
    hosts = counts.df.filter(F.col("dst").isNull()).select(
        "src", F.col("linking_pages").alias("host_pages")
    )
    links = salted_join(counts, hosts, ["src"]).dropna()
    shares = links.withColumn(
        "page_share", F.col("linking_pages") / F.col("host_pages")
    )
    return shares.filter(F.col("page_share") >= min_share)


def anchor_texts(pages: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` anchor texts for each ``host``, ranked by the number of external hosts using them."""
    entries = F.arrays_zip(
        F.col("link_hosts").alias("dst"), F.col("links.text").alias("text")
    )
    links = (
        classify_host_links(pages)
        .select(F.col("host").alias("src"), F.inline(entries))
        .dropna()
    )
    per_source = (
        links.groupBy(
            "src",
            F.col("dst").alias("host"),
            normalize_link_text(F.col("text")).alias("anchor_text"),
        )
        .count()
        .filter(F.col("anchor_text") != "")
    )
    text_counts = per_source.groupBy("host", "anchor_text").agg(
        F.count("*").alias("source_hosts"), F.sum("count").alias("link_count")
    )
    return top_per_group(
        text_counts, ["host"], [F.desc("source_hosts"), "anchor_text"], k
    )
