"""Queries on the host graph: link profiles, host similarity and dense subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import backlinks, cocitation, cohesion, mirrors
from linkloom.sources.tables import read_host_links


def host_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's referrers, targets, reciprocal links and share of in-links from its top referrer."""
    return backlinks.link_profiles(read_host_links(spark, data_dir)).withColumnRenamed(
        "id", "host"
    )


def cocited_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-cited hosts for each host."""
    related = cocitation.cocited(read_host_links(spark, data_dir), k=5)
    return related.toDF("host", "place", "related_host", "shared_sources", "jaccard")


def mirror_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with near-duplicate out-links, which are double-counted in ranking."""
    pairs = mirrors.mirror_pairs(read_host_links(spark, data_dir))
    return pairs.toDF("host_a", "host_b", "shared_targets", "jaccard")


def host_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's triangle count and clustering coefficient."""
    return cohesion.triangle_counts(read_host_links(spark, data_dir)).withColumnRenamed(
        "id", "host"
    )


def host_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's core number in the k-core decomposition of the graph."""
    return cohesion.core_numbers(read_host_links(spark, data_dir)).withColumnRenamed(
        "id", "host"
    )
