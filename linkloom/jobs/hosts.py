"""Jobs that clean and rank a host graph and track its link history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import (
    TWO_LABEL_SUFFIXES,
    normalize_host,
    registered_domain,
)
from linkloom.jobs.models import classify_spam
from linkloom.jobs.rank import write_ranking
from linkloom.operators.fetches import link_periods
from linkloom.operators.graph import simple_edges, vertices
from linkloom.operators.ordering import number_rows, rank_order, with_rank_positions
from linkloom.operators.pagerank import (
    TOLERANCE,
    validate_parameters,
    pagerank_converged,
)
from linkloom.operators.rank_variants import discounted_ranks
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import cleaned_up, materialize


@cleaned_up()
def rank_registered_domains(
    links: DataFrame,
    output: str,
    endings: Sequence[str] = TWO_LABEL_SUFFIXES,
    tolerance: float = TOLERANCE,
) -> Report:
    """Group hosts by registered domain and rank the domains, writing links with an invalid host to ``quarantine``.

    Writes ``ranks`` sorted by rank position, and the ``places`` table, which includes each domain's host count.
    """
    spark = links.sparkSession
    validate_parameters(tolerance=tolerance)
    files.require_new_output(spark, output)
    normalized_hosts = {
        column: normalize_host(F.col(column)) for column in ("src", "dst")
    }
    links.filter(
        normalized_hosts["src"].isNull() | normalized_hosts["dst"].isNull()
    ).write.parquet(f"{output}/quarantine")

    host_edges = materialize(
        links.select("src", "dst").distinct().withColumns(normalized_hosts).dropna()
    )
    domain_columns = {
        column: registered_domain(F.col(column), endings) for column in ("src", "dst")
    }
    ranks = pagerank_converged(
        simple_edges(host_edges.withColumns(domain_columns)), tolerance
    )
    host_counts = (
        vertices(host_edges)
        .groupBy(registered_domain(F.col("id"), endings).alias("id"))
        .count()
    )
    ranked_count = write_ranking(
        host_counts.toDF("id", "host_count").join(ranks, "id"), output, "domain"
    )
    quarantined_count = spark.read.parquet(f"{output}/quarantine").count()
    return write_report(
        spark, output, {"ranked": ranked_count, "set_aside": quarantined_count}
    )


@cleaned_up()
def rank_without_spam(
    links: DataFrame, labels: DataFrame, output: str, tolerance: float = TOLERANCE
) -> Report:
    """Write host spam scores to ``spam``, and rankings with and without spam discounting to ``places``."""
    spark = links.sparkSession
    validate_parameters(tolerance=tolerance)
    files.require_new_output(spark, output)
    report = classify_spam(links, labels, f"{output}/spam")
    scores = spark.read.parquet(f"{output}/spam/scores")
    host_weights = scores.select("id", (1 - F.col("spam_score")).alias("credit"))
    ranks = materialize(
        scores.join(
            discounted_ranks(simple_edges(links), host_weights, tolerance), "id"
        )
    )
    rank_positions = number_rows(
        with_rank_positions(ranks),
        rank_order("id", "clean_rank"),
        "clean_place",
        start=1,
    )
    rank_comparison = rank_positions.withColumn(
        "places_lost", F.col("clean_place") - F.col("place")
    )
    rank_comparison.withColumnRenamed("id", "host").write.parquet(f"{output}/places")
    return write_report(spark, output, report)


@cleaned_up()
def store_link_history(pages: DataFrame, output: str) -> Report:
    """Write the validity intervals of each page's links to each external site to the ``history`` table."""
    spark = pages.sparkSession
    files.require_new_output(spark, output)
    link_periods(pages).write.parquet(f"{output}/history")
    return write_report(
        spark, output, {"periods": spark.read.parquet(f"{output}/history").count()}
    )


def links_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """List the links in a stored history that were valid at a point in time (start inclusive, end exclusive)."""
    return history.filter(
        (F.col("valid_from") <= moment)
        & F.coalesce(F.col("valid_to") > moment, F.lit(True))
    )
