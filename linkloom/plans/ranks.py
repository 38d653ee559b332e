"""Queries that rank pages and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs import hosts as host_jobs
from linkloom.jobs import rank as rank_jobs
from linkloom.jobs import refresh
from linkloom.operators import (
    exact_ranks,
    fetches,
    pagerank,
    rank_studies,
    rank_variants,
    sites,
)
from linkloom.operators.backlinks import split_latest_month
from linkloom.operators.domains import iter_domain_names, with_domains
from linkloom.operators.graph import simple_edges
from linkloom.operators.ordering import top_ranked
from linkloom.operators.page_links import page_graph
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sinks.tables import VersionedTable
from linkloom.sources.tables import (
    read_domains,
    read_fetches,
    read_host_links,
    read_indexed_graph,
    read_numeric_arcs,
    read_table,
)


def pagerank_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations of PageRank on the page graph."""
    return pagerank.pagerank_fixed(read_table(spark, data_dir, "page_arcs"))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to the default convergence tolerance and return raw and normalized page ranks."""
    return pagerank.with_normalized_rank(
        pagerank.pagerank_converged(read_table(spark, data_dir, "page_arcs"))
    )


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 indexed pages by converged PageRank."""
    ranks = pagerank.pagerank_converged(
        read_table(spark, data_dir, "page_arcs")
    ).withColumnRenamed("id", "page_id")
    top_pages = top_ranked(
        read_table(spark, data_dir, "page_index").join(ranks, "page_id"), 100, "page_id"
    )
    return top_pages.select(F.col("place").cast("int"), "page_id", "page_name", "rank")


def top_pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-ranked pages for each host."""
    top_k = sites.top_pages_per_host(
        pagerank_fixed(spark, data_dir), read_table(spark, data_dir, "page_index"), k=3
    )
    return top_k.select("host", "place", "page_id", "page_name", "rank")


def host_rank_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's share of the total PageRank."""
    return sites.host_rank_rollup(
        pagerank_fixed(spark, data_dir), read_table(spark, data_dir, "page_index")
    )


def host_rank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's internal, outbound and inbound rank flow, and the rank lost to dangling pages."""
    return sites.rank_balance(*read_indexed_graph(spark, data_dir))


def split_rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose rank is split across multiple URL variants."""
    return sites.split_ranks(
        pagerank_fixed(spark, data_dir), read_table(spark, data_dir, "page_index")
    )


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three in-links that contribute most to each page's rank."""
    return rank_studies.rank_contributors(read_table(spark, data_dir, "page_arcs"), k=3)


def rank_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rank convergence and the number of dropped pages over ten iterations."""
    trace = rank_studies.iteration_trace(
        read_table(spark, data_dir, "page_arcs"), iterations=10
    )
    return trace.withColumnRenamed("iteration", "round_no")


def rank_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's score and position under fixed-iteration and converged PageRank."""
    comparison = rank_studies.compare_methods(read_table(spark, data_dir, "page_arcs"))
    return comparison.select(
        "id",
        "fixed_rank",
        "converged_rank",
        "fixed_place",
        "converged_place",
        "place_shift",
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric host graph with reset probabilities of 5, 15, 30 and 50 percent."""
    sweep = rank_studies.damping_sweep(
        read_numeric_arcs(spark, data_dir), [5, 15, 30, 50]
    )
    return sweep.select("reset_percent", "id", "rank")


def pagerank_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard PageRank probabilities for the numeric host graph."""
    return exact_ranks.pagerank_probability(read_numeric_arcs(spark, data_dir))


def domain_ranks_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence on each selected domain's internal page graph."""
    edges = page_graph(read_fetches(spark, data_dir), read_domains(spark, data_dir))
    return pagerank.pagerank_converged(edges, by=["domain"]).withColumnRenamed(
        "id", "page"
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's crawl frontier: linked but unfetched pages, prioritized by rank."""
    return fetches.crawl_frontier(
        read_fetches(spark, data_dir), read_domains(spark, data_dir)
    )


def domain_personalized_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank on the full page graph, with one seed set per selected domain."""
    (arcs, index), domains = read_indexed_graph(spark, data_dir), read_domains(
        spark, data_dir
    )
    seeds = (
        with_domains(index, "page_name", domains)
        .select("page_id", "domains")
        .toDF("id", "topics")
    )
    return rank_variants.personalized_ranks(
        arcs, seeds, iter_domain_names(domains)
    ).withColumnRenamed("topic", "domain")


def host_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly host ranks and changes in ranking position."""
    return rank_studies.rank_history(
        read_host_links(spark, data_dir)
    ).withColumnRenamed("id", "host")


def host_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use TrustRank to measure how much of each host's rank comes from hosts labeled as non-spam."""
    trusted = (
        read_table(spark, data_dir, "host_labels")
        .filter(~F.col("is_spam"))
        .select(F.col("host").alias("id"))
    )
    scores = rank_variants.trust_ranks(
        simple_edges(read_host_links(spark, data_dir)), trusted
    )
    return scores.withColumnRenamed("id", "host")


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's HITS hub and authority scores after ten iterations."""
    scores = rank_variants.hubs_and_authorities(
        simple_edges(read_host_links(spark, data_dir)), iterations=10
    )
    return scores.withColumnRenamed("id", "host")


def rank_crawl_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all hosts in the raw crawl records."""
    output = output or new_scratch_path(spark)
    rank_jobs.rank_crawl_hosts(read_table(spark, data_dir, "wat_records"), output)
    return spark.read.parquet(f"{output}/places")


def rank_registered_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all registered domains, rolling up their subdomains and hostname variants."""
    output = output or new_scratch_path(spark)
    host_jobs.rank_registered_domains(read_host_links(spark, data_dir), output)
    return spark.read.parquet(f"{output}/places")


def rank_without_spam(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare host ranks and positions before and after discounting links from likely spam hosts."""
    output = output or new_scratch_path(spark)
    host_jobs.rank_without_spam(
        read_host_links(spark, data_dir),
        read_table(spark, data_dir, "host_labels"),
        output,
    )
    return spark.read.parquet(f"{output}/places")


def rank_with_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, pause_after: int = 5
) -> DataFrame:
    """Compute host ranks weighted by link count in two runs, resuming the second from the saved checkpoint."""
    output = output or new_scratch_path(spark)
    rank_jobs.rank_resumably(
        read_host_links(spark, data_dir), output, max_steps=pause_after
    )
    rank_jobs.rank_resumably(read_host_links(spark, data_dir), output)
    return (
        VersionedTable(spark, f"{output}/ranks").read().withColumnRenamed("id", "host")
    )


def refresh_rank_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each crawl's host ranks in order and return the change log of inserts, updates and deletes."""
    output = output or new_scratch_path(spark)
    refresh.refresh_rank_table(read_fetches(spark, data_dir), output)
    return refresh.rank_change_log(spark, output).read()


def pagerank_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return exact host ranks before and after an incremental update with the latest month's links."""
    output = output or new_scratch_path(spark)

    def update_ranks(links: DataFrame, rank_col: str) -> DataFrame:
        refresh.add_links_and_rerank(links, output)
        return VersionedTable(spark, f"{output}/ranks").read().toDF("host", rank_col)

    earlier_links, latest_links = split_latest_month(read_host_links(spark, data_dir))
    return update_ranks(earlier_links, "old_rank").join(
        update_ranks(latest_links, "new_rank"), "host", "right"
    )
