"""Jobs that ingest raw crawl records into tables. The feed may contain duplicate ``record_id`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.ordering import first_per_group
from linkloom.operators.records import explode_links, filter_json_records, parse_wat
from linkloom.runtime import files
from linkloom.runtime.reports import Report, write_report
from linkloom.runtime.scratch import cleaned_up, snapshot

STATUSES = ("ok", "no_links", "no_url", "malformed")


@cleaned_up()
def check_records(records: DataFrame, output: str) -> Report:
    """Write each JSON record's status, URL and link count to ``records``, and malformed records to ``quarantine``."""
    files.require_new_output(records.sparkSession, output)
    is_malformed = F.col("status") == "malformed"
    summary = parse_wat(filter_json_records(records)).select(
        "record_id",
        "status",
        "page_url",
        F.array_size("links").alias("link_count"),
        F.when(is_malformed, F.col("payload")).alias("payload"),
    )
    deduped = snapshot(
        summary.distinct(),
        **{status: F.count_if(F.col("status") == status) for status in STATUSES},
    )
    deduped.df.drop("payload").write.parquet(f"{output}/records")
    deduped.df.filter(is_malformed).select("record_id", "payload").write.parquet(
        f"{output}/quarantine"
    )
    return write_report(
        records.sparkSession, output, {"records_in": deduped.rows, **deduped.metrics}
    )


def store_links(records: DataFrame, output: str) -> Report:
    """Write every link in the valid records to ``links``, with its position on the page and an anchor flag."""
    spark = records.sparkSession
    files.require_new_output(spark, output)
    valid_records = (
        parse_wat(filter_json_records(records))
        .filter(F.col("status") == "ok")
        .select("record_id", "page_url", "links")
    )
    links = explode_links(first_per_group(valid_records, ["record_id"], ["record_id"]))
    links.select(
        "record_id", "pos", "page_url", "path", "href", "is_anchor"
    ).write.parquet(f"{output}/links")
    return write_report(
        spark, output, {"links": spark.read.parquet(f"{output}/links").count()}
    )
