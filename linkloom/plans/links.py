"""Queries that inspect crawl records and fetched pages and extract edges from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs import hosts as host_jobs
from linkloom.jobs import records as record_jobs
from linkloom.jobs import refresh
from linkloom.operators import counters, fetches, host_links, page_links, records
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import read_domains, read_fetches, read_table
from linkloom.sources.text import select_valid_lines, parse_index_lines


def parse_wat_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each JSON record's page URL and link count, or the reason it is invalid."""
    output = output or new_scratch_path(spark)
    record_jobs.check_records(read_table(spark, data_dir, "wat_records"), output)
    return spark.read.parquet(f"{output}/records")


def wat_link_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the links of all valid records, with their position on the page and an anchor flag."""
    output = output or new_scratch_path(spark)
    record_jobs.store_links(read_table(spark, data_dir, "wat_records"), output)
    return spark.read.parquet(f"{output}/links")


def crawl_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON records read per archive and those that fail page or host extraction."""
    raw_records = read_table(spark, data_dir, "wat_records")
    return counters.crawl_stats(
        raw_records, read_domains(spark, data_dir), by=["file_name"]
    )


def html_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract anchors from raw HTML pages and resolve them against the page URL."""
    pages = records.wat_from_html(read_table(spark, data_dir, "pages"))
    return page_links.resolve_links(pages).select("page_id", "pos", "href", "target")


def page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched domain and page key for each fetch."""
    keyed = page_links.with_page_keys(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )
    return keyed.select(
        "record_id",
        "domain",
        F.col("src").alias("page_key"),
        F.col("key_status").alias("status"),
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and resolve every anchor on pages with a non-null page key."""
    anchors = records.filter_anchor_links(
        page_links.resolve_links(read_fetches(spark, data_dir))
    )
    return anchors.filter(F.col("src").isNotNull()).select(
        "record_id", "pos", "kind", "target"
    )


def page_link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link on an in-domain page as kept, skipped, failed or lost after an earlier failure."""
    outcomes = page_links.link_outcomes(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )
    return outcomes.select("record_id", "pos", "src", "outcome", "dst")


def domain_page_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected domain's distinct internal page links, from fetched pages rather than archives."""
    return page_links.page_graph(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )


def page_graph_skip_bad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links per page edge in both lenient mode (skip failing links) and strict mode."""
    return page_links.lenient_edge_counts(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )


def domain_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched fetches, assigned fetches (first match wins) and edges for each name in the host index."""
    entries = select_valid_lines(
        parse_index_lines(read_table(spark, data_dir, "index_lines")), "name", "line_id"
    )
    domains = entries.toDF("domain", "domain_no").filter(F.col("domain") != "")
    return page_links.domain_coverage(read_fetches(spark, data_dir), domains)


def host_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links and distinct fetches for each cross-site host edge."""
    return host_links.host_edge_counts(read_fetches(spark, data_dir))


def sitewide_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-site links that appear on at least half of a host's pages and so should count only once."""
    return host_links.find_sitewide_links(read_fetches(spark, data_dir))


def anchor_texts_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's top five anchor texts by number of referring sites."""
    top_texts = host_links.anchor_texts(read_table(spark, data_dir, "wat_pages"), k=5)
    return top_texts.select(
        "host", "place", "anchor_text", "source_hosts", "link_count"
    )


def link_churn_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added, removed and retained per page between consecutive crawls."""
    return fetches.link_churn(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each page's links change, for recrawl scheduling."""
    return fetches.change_rates(read_fetches(spark, data_dir))


def backlink_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validity intervals of each page's links to other sites."""
    output = output or new_scratch_path(spark)
    host_jobs.store_link_history(read_fetches(spark, data_dir), output)
    return spark.read.parquet(f"{output}/history")


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current internal links whose target returned an HTTP error on its latest fetch."""
    return fetches.find_broken_links(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )


def upsert_recrawled_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each crawl's links in order and return the stored page graph."""
    output = output or new_scratch_path(spark)
    pages = read_fetches(spark, data_dir)
    domains = read_domains(spark, data_dir)
    for crawl in refresh.iter_crawl_names(pages):
        refresh.upsert_links(pages.filter(F.col("crawl") == crawl), output, domains)
    return refresh.read_stored_links(spark, output)
