"""Jobs that extract edge lists from crawl archives.

Archives are read once. Only the required fields of each record are materialized to a scratch table, from
which the edges, counters and list of bad archives are derived.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import escape_separators
from linkloom.operators.counters import count_exceptions, records_in
from linkloom.operators.domains import (
    Domains,
    with_domain_labels,
    fingerprint_domains,
    route_by_domain,
    validate_labels,
)
from linkloom.operators.graph import edge_counts, sort_edges
from linkloom.operators.host_links import classify_host_links
from linkloom.operators.page_links import classify_page_links
from linkloom.operators.records import parse_wat
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import Snapshot, cleaned_up, snapshot
from linkloom.sinks.tables import MergedTable, VersionedTable
from linkloom.sinks.text import write_edges, write_edges_by_domain
from linkloom.sources.archives import Crawl, read_manifest, scan_archives, scan_crawl


class EdgeCountTable(MergedTable):
    """Output table of range-based extraction, storing each edge's link count and the first range it appears in.

    Page edges are ``labelled`` by their domain; host edges are not.
    """

    def __init__(self, spark: SparkSession, output: str, labelled: bool = True) -> None:
        keys = ["label", "src", "dst"] if labelled else ["src", "dst"]
        schema = (
            "".join(f"{key} string, " for key in keys)
            + "link_count long, first_range int"
        )
        super().__init__(spark, f"{output}/edges", keys, schema)

    def _combine(self, df: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("link_count").alias("link_count"),
            F.min("first_range").alias("first_range"),
        ]
        return df.groupBy(*self.keys).agg(*aggregations)


def archive_counters() -> dict[str, Column]:
    """Return aggregates that count total, missing and damaged archives from a scan's end-of-archive rows."""
    status = F.col("archive_status")
    return {
        "archives": F.count(status),
        "missing_archives": F.count_if(status == "missing"),
        "damaged_archives": F.count_if(status == "damaged"),
    }


def _snapshot_links(
    classified_df: DataFrame, level: str, src_col: str, targets_col: str
) -> Snapshot:
    status = F.col("archive_status")
    projected_df = classified_df.select(
        F.when(status != "ok", F.col("archive_path")).alias("archive_path"),
        status,
        "status",
        f"{level}_exception",
        F.when(F.array_size(targets_col) > 0, F.col(src_col)).alias("src"),
        F.col(targets_col).alias("targets"),
    )
    return snapshot(
        projected_df,
        **archive_counters(),
        records_in=records_in(),
        **{f"{level}_exceptions": count_exceptions(level)},
    )


def snapshot_page_links(
    scan_df: DataFrame, domains: Domains, on_error: str = "abort_page"
) -> Snapshot:
    """Materialize the page links from an archive scan, collecting the scan's counters as metrics."""
    return _snapshot_links(
        classify_page_links(parse_wat(scan_df), domains, on_error),
        "page",
        "src",
        "targets",
    )


def snapshot_host_links(scan_df: DataFrame, on_error: str = "abort_page") -> Snapshot:
    """Materialize the cross-site links from an archive scan, collecting the scan's counters as metrics."""
    return _snapshot_links(
        classify_host_links(parse_wat(scan_df), on_error),
        "host",
        "host",
        "target_hosts",
    )


def _get_escaped_links(df: DataFrame) -> DataFrame:
    links = df.withColumn("dst", F.explode("targets")).drop("targets")
    return links.withColumns(
        {column: escape_separators(F.col(column)) for column in ("src", "dst")}
    )


def get_labelled_links(
    scan_snapshot: Snapshot, domains: Domains, full_names: bool = False
) -> DataFrame:
    """Return ``(label, src, dst)`` for every link in a page-link snapshot, escaped for text output."""
    return _get_escaped_links(
        with_domain_labels(
            route_by_domain(scan_snapshot.df.select("src", "targets"), domains),
            full_names,
        )
    )


def get_host_links(scan_snapshot: Snapshot) -> DataFrame:
    """Return ``(src, dst)`` for every link in a host-link snapshot, escaped for text output."""
    return _get_escaped_links(scan_snapshot.df.select("src", "targets"))


def _get_bad_archives(scan_snapshot: Snapshot) -> DataFrame:
    return scan_snapshot.df.filter(F.col("archive_status") != "ok").select(
        "archive_path", "archive_status"
    )


def write_scan_report(scan_snapshot: Snapshot, output: str) -> Report:
    """Write the ``bad_archives`` table and the scan report."""
    _get_bad_archives(scan_snapshot).hint("rebalance").write.parquet(
        f"{output}/bad_archives"
    )
    return write_report(scan_snapshot.df.sparkSession, output, scan_snapshot.metrics)


@cleaned_up()
def extract_page_graphs(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    domains: Domains,
    on_error: str = "abort_page",
    full_names: bool = False,
    format: str = "text",
    sort: bool = False,
) -> Report:
    """Write each selected domain's distinct internal page links to ``edges/label=<label>``."""
    validate_labels(domains, full_names)
    files.require_new_output(spark, output)
    scan_snapshot = snapshot_page_links(scan_crawl(spark, crawl), domains, on_error)
    edges = get_labelled_links(scan_snapshot, domains, full_names).distinct()
    write_edges_by_domain(
        sort_edges(edges, ["label"]) if sort else edges, f"{output}/edges", format
    )
    return write_scan_report(scan_snapshot, output)


@cleaned_up()
def extract_host_graph(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    on_error: str = "abort_page",
    format: str = "text",
    sort: bool = False,
) -> Report:
    """Write the distinct cross-site links to ``edges``."""
    files.require_new_output(spark, output)
    scan_snapshot = snapshot_host_links(scan_crawl(spark, crawl), on_error)
    edges = get_host_links(scan_snapshot).distinct()
    write_edges(sort_edges(edges) if sort else edges, f"{output}/edges", format)
    return write_scan_report(scan_snapshot, output)


def _merge_edge_counts_by_range(
    table: EdgeCountTable,
    output: str,
    crawl: Crawl,
    run_config: dict[str, Any],
    extract_links: Callable[[DataFrame], tuple[Snapshot, DataFrame]],
    before_publish: Callable[[int], None] | None,
) -> Report:
    """Run ``extract_links`` on the scan of each unfinished range and merge the edge counts into ``table``."""
    spark, ranges = table.spark, run_config["ranges"]
    if ranges < 1:
        raise ValueError("at least one range is needed")
    manifest_snapshot = snapshot(
        read_manifest(spark, crawl),
        checksum=F.bit_xor(F.xxhash64("line_pos", "archive_path")),
    )
    run_config = run_config | {"manifest": manifest_snapshot.metrics["checksum"]}
    bad_archives_table = VersionedTable(spark, f"{output}/bad_archives")
    if table.progress.get("plan", run_config) != run_config:
        raise ValueError(f"{output} was begun with another manifest or other options")

    range_no_expr = F.floor(
        ranges * (F.min("line_pos") - crawl.first) / max(manifest_snapshot.rows, 1)
    )
    archives = manifest_snapshot.df.groupBy("archive_path").agg(
        range_no_expr.alias("range_no")
    )
    for range_no in range(table.progress.get("finished_ranges", 0), ranges):
        with cleaned_up():
            scan_snapshot, links = extract_links(
                scan_archives(
                    archives.filter(F.col("range_no") == range_no), crawl.prefix
                )
            )
            link_counts = edge_counts(links, "link_count", table.keys[:-2]).withColumn(
                "first_range", F.lit(range_no)
            )
            staged_dirs = table.stage_merge(link_counts)
            if (
                scan_snapshot.metrics["missing_archives"]
                or scan_snapshot.metrics["damaged_archives"]
            ):
                bad_archives_table.append_new(_get_bad_archives(scan_snapshot))
        if before_publish:
            before_publish(range_no)
        previous_counters = table.progress.get("counters", {})
        counters = {
            name: previous_counters.get(name, 0) + count
            for name, count in scan_snapshot.metrics.items()
        }
        table.publish(
            staged_dirs,
            link_counts.schema,
            plan=run_config,
            finished_ranges=range_no + 1,
            counters=counters,
        )
    return table.progress["counters"]


@cleaned_up()
def extract_in_ranges(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    domains: Domains,
    ranges: int = 4,
    on_error: str = "abort_page",
    full_names: bool = False,
    *,
    before_publish: Callable[[int], None] | None = None,
) -> Report:
    """Merge page link counts into the ``edges`` table one manifest range at a time, resuming any earlier run.

    Manifest lines are split evenly across ranges, and a duplicate path is assigned by its first occurrence. A
    range's edges and completion marker are committed atomically, so an interruption never loses or duplicates edges.
    ``before_publish`` is called with the range number after its edges are staged; raising aborts the commit.
    Any missing or damaged archives are recorded in the ``bad_archives`` table.
    """

    def extract_links(scan_df: DataFrame) -> tuple[Snapshot, DataFrame]:
        scan_snapshot = snapshot_page_links(scan_df, domains, on_error)
        return scan_snapshot, get_labelled_links(scan_snapshot, domains, full_names)

    validate_labels(domains, full_names)
    run_config = {
        "ranges": ranges,
        "domains": fingerprint_domains(domains),
        "on_error": on_error,
        "full_names": full_names,
    }
    return _merge_edge_counts_by_range(
        EdgeCountTable(spark, output),
        output,
        crawl,
        run_config,
        extract_links,
        before_publish,
    )


@cleaned_up()
def extract_hosts_in_ranges(
    spark: SparkSession,
    output: str,
    crawl: Crawl,
    ranges: int = 4,
    on_error: str = "abort_page",
    *,
    before_publish: Callable[[int], None] | None = None,
) -> Report:
    """Merge cross-site link counts into the ``edges`` table one manifest range at a time, resuming any earlier run.

    Ranges, interruptions and bad archives are handled the same way as for page links.
    """

    def extract_links(scan_df: DataFrame) -> tuple[Snapshot, DataFrame]:
        scan_snapshot = snapshot_host_links(scan_df, on_error)
        return scan_snapshot, get_host_links(scan_snapshot)

    run_config = {"ranges": ranges, "on_error": on_error}
    return _merge_edge_counts_by_range(
        EdgeCountTable(spark, output, labelled=False),
        output,
        crawl,
        run_config,
        extract_links,
        before_publish,
    )
