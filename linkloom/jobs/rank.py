"""PageRank jobs that read graph files or crawl data and write ranked lists."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.edge_files import load_indexed_graph
from linkloom.jobs.extract import (
    snapshot_host_links,
    snapshot_page_links,
    get_labelled_links,
    write_scan_report,
    get_host_links,
)
from linkloom.operators.counters import count_exceptions, records_in
from linkloom.operators.domains import Domains, validate_labels
from linkloom.operators.graph import edge_counts
from linkloom.operators.host_links import explode_host_edges, classify_host_links
from linkloom.operators.ordering import rank_order, sorted_and_numbered
from linkloom.operators.pagerank import (
    ITERATIONS,
    RESET,
    TOLERANCE,
    sum_deltas,
    validate_parameters,
    label_ranks,
    pagerank_converged,
    pagerank_fixed,
    propagate_deltas,
    init_deltas,
)
from linkloom.operators.propagation import pinned_graph
from linkloom.operators.records import filter_json_records, parse_wat
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import cleaned_up, snapshot
from linkloom.sinks.tables import VersionedTable
from linkloom.sinks.text import write_ranks
from linkloom.sources.archives import Crawl, scan_crawl
from linkloom.sources.text import read_edges


@cleaned_up()
def rank_edge_file(
    spark: SparkSession,
    edges: str,
    output: str,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    format: str = "text",
) -> Report:
    """Run fixed-iteration PageRank on files of URL pairs and write ``ranks``."""
    validate_parameters(reset)
    files.require_new_output(spark, output)
    ranks = pagerank_fixed(read_edges(spark, edges), iterations, reset)
    return write_report(
        spark, output, {"ranked": write_ranks(ranks, f"{output}/ranks", format=format)}
    )


@cleaned_up()
def rank_indexed_graph(
    spark: SparkSession,
    arcs: str,
    index: str,
    output: str,
    tolerance: float = TOLERANCE,
    reset: float = RESET,
    strict: bool = False,
    format: str = "text",
) -> Report:
    """Run PageRank to convergence on a numeric arc file and write ``ranks`` with vertex names from the index.

    Malformed lines in either file go to the ``quarantine`` table; with ``strict`` they fail the job first.
    """
    validate_parameters(reset, tolerance)
    files.require_new_output(spark, output)
    graph, names = load_indexed_graph(
        spark, arcs, index, f"{output}/quarantine", strict
    )
    named_ranks = label_ranks(pagerank_converged(graph, tolerance, reset), names)
    report = {
        "ranked": write_ranks(named_ranks, f"{output}/ranks", "name", format),
        "bad_lines": spark.read.parquet(f"{output}/quarantine").count(),
    }
    return write_report(spark, output, report)


def write_ranking(
    ranks: DataFrame, output: str, key: str, by: Sequence[str] = ()
) -> int:
    """Write ``ranks`` as text sorted by ``place`` and as the ``places`` table, and return the row count."""
    with sorted_and_numbered(
        ranks.withColumnRenamed("id", key), rank_order(key), "place", by, start=1
    ) as ranked:
        ranked.write.parquet(f"{output}/places")
        # A partitioned writer sorts only by its partition columns unless the rows are known to be sorted already.
        return write_ranks(
            ranked.sortWithinPartitions(*by, "place") if by else ranked,
            f"{output}/ranks",
            key,
            by=by,
        )


@cleaned_up()
def rank_crawl_pages(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    domains: Domains,
    iterations: int = ITERATIONS,
    tolerance: float | None = None,
    on_error: str = "abort_page",
    full_names: bool = False,
) -> Report:
    """Rank the pages of each selected domain directly from the crawl archives.

    Writes ``ranks/label=<label>`` sorted by ``place``, and the same ranking to the ``places`` table. If
    ``tolerance`` is set, PageRank runs to convergence and ``iterations`` is ignored.
    """
    validate_labels(domains, full_names)
    files.require_new_output(spark, output)
    link_snapshot = snapshot_page_links(scan_crawl(spark, crawl), domains, on_error)
    edges = get_labelled_links(link_snapshot, domains, full_names).distinct()
    by = ["label"]
    if tolerance is None:
        ranks = pagerank_fixed(edges, iterations, by=by)
    else:
        ranks = pagerank_converged(edges, tolerance, by=by)
    write_ranking(ranks, output, "page", by)
    return write_scan_report(link_snapshot, output)


@cleaned_up()
def rank_manifest_hosts(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    tolerance: float = TOLERANCE,
    on_error: str = "abort_page",
) -> Report:
    """Run PageRank to convergence on all hosts directly from the crawl archives.

    Writes ``ranks`` sorted by ``place``, and the same ranking to the ``places`` table.
    """
    validate_parameters(tolerance=tolerance)
    files.require_new_output(spark, output)
    link_snapshot = snapshot_host_links(scan_crawl(spark, crawl), on_error)
    write_ranking(
        pagerank_converged(get_host_links(link_snapshot).distinct(), tolerance),
        output,
        "host",
    )
    return write_scan_report(link_snapshot, output)


@cleaned_up()
def rank_crawl_hosts(
    records: DataFrame,
    output: str,
    tolerance: float = TOLERANCE,
    iterations: int | None = None,
) -> Report:
    """Run PageRank to convergence on all hosts in the raw crawl records.

    Writes ``ranks`` sorted by ``place``, and the same ranking to the ``places`` table with names unescaped.
    If ``iterations`` is set, PageRank runs for that many iterations instead.
    """
    validate_parameters(tolerance=tolerance)
    files.require_new_output(records.sparkSession, output)
    classified = classify_host_links(parse_wat(filter_json_records(records)))
    targets = F.array_distinct("target_hosts").alias("target_hosts")
    link_snapshot = snapshot(
        classified.select(
            "record_id", "status", "host_exception", "host", targets
        ).distinct(),
        records_in=records_in(),
        host_exceptions=count_exceptions("host"),
    )
    edges = explode_host_edges(link_snapshot.df).distinct()
    ranks = (
        pagerank_converged(edges, tolerance)
        if iterations is None
        else pagerank_fixed(edges, iterations)
    )
    write_ranking(ranks, output, "host")
    return write_report(records.sparkSession, output, link_snapshot.metrics)


@cleaned_up()
def rank_resumably(
    arcs: DataFrame,
    output: str,
    tolerance: float = TOLERANCE,
    max_steps: float = math.inf,
) -> Report:
    """Run PageRank to convergence, checkpointing state so the job can resume after any interruption.

    The deltas of each completed batch of steps are appended to the ``state`` table. Each run performs
    at most ``max_steps`` steps; the run that converges publishes the ``ranks`` table.
    """
    validate_parameters(tolerance=tolerance)
    spark = arcs.sparkSession
    state = VersionedTable(spark, f"{output}/state")
    ranks = VersionedTable(spark, f"{output}/ranks")
    checksum = arcs.agg(F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()[
        0
    ]
    plan = {"arcs": str(checksum), "tolerance": tolerance}
    if state.progress.get("plan", plan) != plan:
        raise ValueError(f"{output} was begun with other arcs or another tolerance")

    if not state.progress.get("settled"):
        with pinned_graph(edge_counts(arcs), memory=True) as graph:
            if not state.exists:
                initial_deltas = init_deltas(graph.vertices(), rank=RESET)
                state.append(
                    initial_deltas.withColumn("step", F.lit(0)), plan=plan, steps=0
                )
            start_step = state.progress["steps"]
            pending_deltas = (
                state.read().filter(F.col("step") == start_step).drop("step")
            )
            for steps, deltas in propagate_deltas(
                graph, pending_deltas, tolerance, max_steps=max_steps
            ):
                step, converged = (
                    start_step + steps,
                    deltas.metrics["largest"] <= tolerance,
                )
                state.append(
                    deltas.df.withColumn("step", F.lit(step)),
                    steps=step,
                    settled=converged,
                )
    if state.progress.get("settled") and not ranks.exists:
        ranks.replace(sum_deltas([state.read().drop("step")]))
    return {"steps": state.progress["steps"], "finished": ranks.exists}
