"""Counters over parsed crawl records: how many were read, and how many raised an exception."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.domains import Domains
from linkloom.operators.host_links import classify_host_links
from linkloom.operators.page_links import classify_page_links
from linkloom.operators.records import parse_wat


def records_in() -> Column:
    """Return an aggregate expression that counts JSON records, valid or not."""
    return F.count("status").alias("records_in")


def count_exceptions(level: str) -> Column:
    """Return an aggregate that counts records that are malformed or raise at ``level`` (``page`` or ``host``)."""
    return F.count_if(
        (F.col("status") == "malformed") | F.col(f"{level}_exception")
    ).alias(f"{level}_exceptions")


def crawl_stats(
    records: DataFrame, domains: Domains, by: Sequence[str] = ()
) -> DataFrame:
    """Count input records and page- and host-level exceptions per ``by`` group, counting each ``record_id`` once.

    Records are projected to their flags before deduplication to avoid shuffling record bodies.
    """
    classified = classify_host_links(classify_page_links(parse_wat(records), domains))
    flags = classified.select(
        *by, "record_id", "status", "page_exception", "host_exception"
    ).distinct()
    return flags.groupBy(*by).agg(
        records_in(), count_exceptions("page"), count_exceptions("host")
    )
