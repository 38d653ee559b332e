"""Page-to-page links within selected domains.

By default, a failed link also drops the remaining links on its page. Links are therefore classified
within the page's array, which preserves their order and avoids a shuffle until the edges are known.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators.columns import compute_once
from linkloom.operators.domains import (
    Domains,
    build_domain_list,
    route_by_domain,
    with_domains,
)
from linkloom.operators.records import explode_links, is_anchor, is_incomplete

ON_ERROR = ("abort_page", "skip_link")


def should_abort_page(on_error: str) -> bool:
    """Return True if a failed link aborts its page (``abort_page``), or False if it is skipped (``skip_link``)."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    return on_error == "abort_page"


def with_page_keys(pages: DataFrame, domains: Domains) -> DataFrame:
    """Add the matched ``domain``, the page key ``src`` and ``key_status``.

    The status is ``unmatched`` if no domain matches, ``error`` if stripping the URL's scheme and suffix
    leaves an empty string, ``empty`` if it leaves only a slash, and ``ok`` otherwise.
    """
    url = F.col("page_url")
    stripped_url = F.col("_cut")
    pages_with_domains = with_domains(pages, "page_url", domains)
    matched = compute_once(
        pages_with_domains,
        domain=F.get("domains", 0),
        _cut=urls.strip_url_suffix(urls.strip_scheme(url)),
    )
    status = (
        F.when(F.col("domain").isNull(), "unmatched")
        .when(stripped_url == "", "error")
        .when(stripped_url == "/", "empty")
        .otherwise("ok")
    )
    return compute_once(
        matched, src=urls.as_page_key(stripped_url), key_status=status
    ).drop("_cut", "domains")


def resolve_links(pages: DataFrame) -> DataFrame:
    """Return one row per link with its page key ``src``, plus ``kind`` and ``target`` for anchors of keyed pages."""
    links = explode_links(compute_once(pages, src=urls.page_key(F.col("page_url"))))
    is_resolvable = F.col("is_anchor") & F.col("src").isNotNull()
    resolved = compute_once(
        links,
        _resolved=F.when(is_resolvable, urls.resolve_href(F.col("src"), F.col("href"))),
    )
    return resolved.select(*links.columns, "_resolved.*")


@cache
def _classify_links() -> Column:
    """Return a ``struct<failure, dst>`` per link of a keyed page; both fields are null for skipped links."""
    links = F.col("links")
    src = F.col("src")
    domain = F.col("domain")

    def resolve(link: Column) -> Column:
        resolved = F.when(
            is_anchor(link["path"], link["url"]), urls.resolve_href(src, link["url"])
        )
        return F.struct(
            is_incomplete(link).alias("incomplete"), resolved.alias("resolved")
        )

    def restrict_to_domain(link: Column) -> Column:
        failure = F.when(link["incomplete"], "abort").when(
            link["resolved"]["kind"] == "error", "error"
        )
        target = link["resolved"]["target"]
        return F.struct(
            failure.alias("failure"),
            F.when(target.contains(domain), urls.strip_url_suffix(target)).alias("cut"),
        )

    def classify(link: Column) -> Column:
        failure = F.when(link["cut"] == "", "error").otherwise(link["failure"])
        dst = urls.as_page_key(link["cut"])
        return F.struct(failure.alias("failure"), F.when(dst != src, dst).alias("dst"))

    return F.transform(
        F.transform(F.transform(links, resolve), restrict_to_domain), classify
    )


def classify_page_links(
    pages: DataFrame, domains: Domains, on_error: str = "abort_page"
) -> DataFrame:
    """Classify the links of every page, keeping one row per page.

    Adds the columns of :func:`with_page_keys`, and for pages whose key is ``ok``: ``verdicts``, one per
    link; ``first_failure``, the position of the first failed link; and ``targets``, the linked pages,
    including duplicates. ``page_exception`` flags an error in the URL or in that first failed link.
    """
    classified = compute_once(
        with_page_keys(pages, domains),
        verdicts=F.when(F.col("key_status") == "ok", _classify_links()),
    )
    failure_positions = F.transform(
        "verdicts", lambda link, pos: F.when(link["failure"].isNotNull(), pos)
    )
    classified = compute_once(classified, first_failure=F.array_min(failure_positions))

    targets = F.col("verdicts.dst")
    if should_abort_page(on_error):
        targets = F.slice(
            targets, 1, F.coalesce("first_failure", F.array_size("verdicts"))
        )
    has_error = (F.col("key_status") == "error") | (
        F.get("verdicts", F.col("first_failure"))["failure"] == "error"
    )
    return classified.withColumns(
        {
            "targets": F.array_compact(targets),
            "page_exception": F.coalesce(has_error, F.lit(False)),
        }
    )


def link_outcomes(pages: DataFrame, domains: Domains) -> DataFrame:
    """Return one row per link of an in-domain page, with ``pos``, ``outcome``, ``dst`` and ``own_dst``.

    The outcome is ``keep``, ``skip``, ``abort`` (an incomplete entry), ``error`` or ``lost`` (after
    an earlier failure). ``dst`` is set only for kept links; ``own_dst`` ignores earlier failures.
    """
    links = classify_page_links(pages, domains).select(
        "*", F.posexplode("verdicts").alias("pos", "_link")
    )
    is_after_failure = F.col("pos") > F.col("first_failure")
    dst = F.col("_link.dst")
    outcome = F.coalesce(
        F.when(is_after_failure, "lost"),
        "_link.failure",
        F.when(dst.isNull(), "skip").otherwise("keep"),
    )
    return links.select(
        *(name for name in pages.columns if name != "links"),
        "src",
        "pos",
        outcome.alias("outcome"),
        F.when(outcome == "keep", dst).alias("dst"),
        dst.alias("own_dst"),
    )


def explode_domain_edges(classified: DataFrame, domains: Domains) -> DataFrame:
    """Return ``(domain, src, dst)`` for each kept link of classified pages, including duplicates."""
    routed = route_by_domain(classified.select("src", "targets"), domains)
    return routed.select("domain", "src", F.explode("targets").alias("dst"))


def page_graph(
    pages: DataFrame, domains: Domains, on_error: str = "abort_page"
) -> DataFrame:
    """Return the distinct ``(domain, src, dst)`` edges of every listed domain's internal graph."""
    return explode_domain_edges(
        classify_page_links(pages, domains, on_error), domains
    ).distinct()


def lenient_edge_counts(pages: DataFrame, domains: Domains) -> DataFrame:
    """Count links per ``(domain, src, dst)`` under both the ``skip_link`` and ``abort_page`` error policies."""
    links = link_outcomes(pages, domains).filter(F.col("own_dst").isNotNull())
    edges = links.select("src", F.col("own_dst").alias("dst"), "outcome")
    return (
        route_by_domain(edges, domains)
        .groupBy("domain", "src", "dst")
        .agg(
            F.count("*").alias("link_count"),
            F.count_if(F.col("outcome") == "keep").alias("strict_count"),
        )
    )


def domain_coverage(pages: DataFrame, names: DataFrame) -> DataFrame:
    """Count matching fetches, first-match fetches and edges per domain in ``names`` ``(domain, domain_no)``."""
    domains = build_domain_list(names)
    matches = with_domains(pages.select("page_url"), "page_url", domains).select(
        F.posexplode("domains")
    )
    fetches = matches.groupBy(F.col("col").alias("domain")).agg(
        F.count("*").alias("matched_fetches"),
        F.count_if(F.col("pos") == 0).alias("claimed_fetches"),
    )
    edges = (
        page_graph(pages.select("page_url", "links"), domains).groupBy("domain").count()
    )
    edges = edges.withColumnRenamed("count", "edge_count")
    return (
        names.select("domain")
        .distinct()
        .join(fetches, "domain", "left")
        .join(edges, "domain", "left")
        .fillna(0)
    )
