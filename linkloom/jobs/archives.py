"""Jobs that inspect, index and export subsets of a downloaded crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.extract import archive_counters, write_scan_report
from linkloom.operators.audits import audit_archives, count_listed_records
from linkloom.operators.domains import Domains, with_domains
from linkloom.operators.records import parse_wat
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import cleaned_up, snapshot
from linkloom.sinks.archives import write_records
from linkloom.sources.archives import (
    Crawl,
    index_records,
    list_archives,
    read_manifest,
    read_warc,
    scan_archives,
    scan_crawl,
)


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """List every archive record in a directory with its main headers, payload size and payload MD5."""
    payload_columns = {
        "body_bytes": F.octet_length("payload").cast("long"),
        "body_md5": F.md5("payload"),
    }
    return read_warc(spark, folder).withColumns(payload_columns).drop("payload")


def count_range(spark: SparkSession, crawl: Crawl) -> DataFrame:
    """Count the records for each line in a manifest range, reading only the archives in that range."""
    manifest = read_manifest(spark, crawl)
    return count_listed_records(manifest, scan_archives(manifest, crawl.prefix))


def audit_download(spark: SparkSession, crawl: Crawl) -> DataFrame:
    """Check files under the prefix against the manifest for missing, unlisted, duplicate or damaged entries."""
    scan_df = scan_archives(list_archives(spark, crawl.prefix), crawl.prefix)
    return audit_archives(read_manifest(spark, crawl), scan_df)


@cleaned_up()
def index_archives(spark: SparkSession, folder: str, output: str) -> Report:
    """Index a directory of archives, writing the byte range of each record with a URL to the ``index`` table."""
    files.require_new_output(spark, output)
    index_records(spark, folder).write.parquet(f"{output}/index")
    return write_report(
        spark, output, {"records": spark.read.parquet(f"{output}/index").count()}
    )


@cleaned_up()
def export_domain_archives(
    spark: SparkSession, output: str, crawl: Crawl, domains: Domains
) -> Report:
    """Copy the selected domains' link records unchanged into new ``archives`` with their own ``manifest``."""
    files.require_new_output(spark, output)
    pages = with_domains(
        parse_wat(scan_crawl(spark, crawl, with_heads=True)).drop("links"),
        "page_url",
        domains,
    )
    matches_domain = F.array_size("domains") > 0
    filtered_df = pages.filter(matches_domain | F.col("archive_status").isNotNull())
    record = F.concat("head", "payload").alias("record")
    projected_df = filtered_df.select("archive_path", "archive_status", record)
    scan_snapshot = snapshot(
        projected_df, **archive_counters(), records=F.count("record")
    )
    archive_paths = write_records(
        scan_snapshot.df.select("record").dropna().hint("rebalance"),
        f"{output}/archives",
    )
    archive_paths.write.text(f"{output}/manifest")
    return write_scan_report(scan_snapshot, output)
