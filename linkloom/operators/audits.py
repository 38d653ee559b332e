"""Consistency checks across input datasets, to run before a long job depends on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.records import is_json
from linkloom.operators.skew import salted_join


def archive_totals(scan: DataFrame) -> DataFrame:
    """Return ``status``, ``file_bytes``, ``records`` and ``json_records`` for each scanned ``archive_path``."""
    return scan.groupBy("archive_path").agg(
        F.max("archive_status").alias("status"),
        F.max("file_bytes").alias("file_bytes"),
        F.count("record_no").alias("records"),
        F.count_if(is_json()).alias("json_records"),
    )


def audit_archives(manifest: DataFrame, scan: DataFrame) -> DataFrame:
    """Return ``times_listed``, ``status``, ``file_bytes`` and ``records`` for each path in the manifest or scan."""
    manifest_counts = manifest.groupBy("archive_path").agg(
        F.count("*").alias("times_listed")
    )
    joined = manifest_counts.join(
        archive_totals(scan).drop("json_records"), "archive_path", "full"
    )
    return joined.fillna({"times_listed": 0, "status": "missing", "records": 0})


def count_listed_records(manifest: DataFrame, scan: DataFrame) -> DataFrame:
    """Return each manifest line with its archive's ``found`` flag and ``records`` and ``json_records`` counts."""
    found = (F.col("status") != "missing").alias("found")
    lines = salted_join(manifest, archive_totals(scan), ["archive_path"])
    return lines.select("line_pos", "archive_path", found, "records", "json_records")


def audit_index(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Find ids that joining ranks to the index would drop or duplicate: ``unindexed``, ``unused`` or ``repeated``."""
    endpoints = edges.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("id")
    )
    edge_counts = endpoints.groupBy("id").agg(F.count("*").alias("arc_count"))
    index_counts = index.groupBy("id").agg(
        F.count("*").alias("entry_count"), F.min("name").alias("first_name")
    )
    entries = F.col("entry_count")
    problem = (
        F.when(entries == 0, "unindexed")
        .when(F.col("arc_count") == 0, "unused")
        .when(entries > 1, "repeated")
    )
    ids = edge_counts.join(index_counts, "id", "full").fillna(
        0, ["arc_count", "entry_count"]
    )
    return ids.select(
        "id", problem.alias("problem"), "arc_count", "entry_count", "first_name"
    ).dropna(subset="problem")
