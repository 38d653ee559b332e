"""Distributed scans of gzip-compressed WARC archives, selected by directory or by manifest."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.ordering import number_rows
from linkloom.operators.skew import salted_join
from linkloom.runtime import files
from linkloom.runtime.scratch import snapshot
from linkloom.sources import warc
from linkloom.sources.stores import Store

ARCHIVES_PER_TASK = 16
FOLDERS_PER_TASK = 256
RANGES_PER_TASK = 4_096
_RECORDS_PER_RANGE = 10_000

RECORD_SCHEMA = "archive_path string, record_no long, warc_type string, target_uri string, content_type string, payload binary"
INDEX_SCHEMA = "archive_path string, record_no long, target_uri string, byte_offset long, byte_length long, skip_bytes long"

# Pickle by value so that executors need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(warc)


@dataclass(frozen=True)
class Crawl:
    """The archives on lines ``first`` to ``last`` of a manifest (zero-based, inclusive).

    The manifest is a text file with one path per line, relative to the directory ``prefix``.
    If ``last`` is omitted, the range extends to the end of the file.
    """

    manifest: str
    prefix: str
    first: int = 0
    last: int | None = None


def read_manifest(spark: SparkSession, crawl: Crawl) -> DataFrame:
    """Read the selected manifest lines as ``(line_pos, archive_path)``."""
    lines = spark.read.text(crawl.manifest).select(
        F.col("value").alias("archive_path"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    in_range = F.col("line_pos") >= crawl.first
    if crawl.last is not None:
        in_range &= F.col("line_pos") <= crawl.last
    numbered = number_rows(lines, ["block", "read_order"], "line_pos")
    return numbered.where(in_range).select("line_pos", "archive_path")


def _map_read_requests(
    requests: DataFrame,
    prefix: str,
    read_rows: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``read_rows`` for each request with the file system, the directory ``prefix`` and the request's columns."""
    location = files.qualify_path(requests.sparkSession, prefix)
    store = Store.of(requests.sparkSession, location)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = store.path(location).rstrip("/")
        request_rows = (row for batch in batches for row in batch.to_pylist())
        return warc.iter_record_batches(
            (
                row
                for request in request_rows
                for row in read_rows(store.fs, root, **request)
            ),
            arrow_schema,
        )

    return requests.mapInArrow(read_partition, schema)


def _repartition_requests(requests: DataFrame, requests_per_task: int) -> DataFrame:
    """Repartition read requests by row count, since each small row represents a lot of I/O."""
    materialized = snapshot(requests)
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    return materialized.df.repartition(
        max(
            1,
            min(materialized.rows, parallelism),
            math.ceil(materialized.rows / requests_per_task),
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` as ``(archive_path, file_bytes)``.

    Spark's built-in listing omits empty and hidden files, which audits must include. Each task lists
    a bounded number of directories and defers the rest to subsequent tasks.
    """
    pending_folders = spark.range(1, numPartitions=1).select(
        F.lit("").alias("archive_path")
    )
    listings = []
    is_folder = F.col("file_bytes").isNull()
    while True:
        requests = pending_folders.withColumn("max_folders", F.lit(FOLDERS_PER_TASK))
        entries = _map_read_requests(
            requests, folder, warc.listing_rows, "archive_path string, file_bytes long"
        )
        materialized = snapshot(entries, folders=F.count_if(is_folder))
        listings.append(materialized.df.where(~is_folder))
        if not materialized.metrics["folders"]:
            return reduce(DataFrame.union, listings)
        pending_folders = _repartition_requests(
            materialized.df.where(is_folder).select("archive_path"), ARCHIVES_PER_TASK
        )


def scan_archive_partitions(
    archives: DataFrame, prefix: str, with_heads: bool = False
) -> DataFrame:
    """Read each ``archive_path`` under ``prefix`` without repartitioning. Supports streaming DataFrames.

    Each archive yields its records plus one status row, in which ``record_no`` is null and
    ``archive_status`` is ``ok``, ``damaged`` or ``missing``. ``with_heads`` adds each record's raw header as ``head``.
    """
    schema = f"{RECORD_SCHEMA}, archive_status string, file_bytes long" + (
        ", head binary" if with_heads else ""
    )
    return _map_read_requests(
        archives.select("archive_path"), prefix, warc.archive_rows, schema
    )


def scan_archives(
    archives: DataFrame, prefix: str, with_heads: bool = False
) -> DataFrame:
    """Deduplicate and repartition the ``archive_path`` values, then scan each file once."""
    return scan_archive_partitions(
        _repartition_requests(
            archives.select("archive_path").distinct(), ARCHIVES_PER_TASK
        ),
        prefix,
        with_heads,
    )


def scan_crawl(
    spark: SparkSession, crawl: Crawl, with_heads: bool = False
) -> DataFrame:
    """Scan only the archives in a manifest range, returning both record and status rows."""
    is_full_manifest = crawl.first <= 0 and crawl.last is None
    archives = (
        spark.read.text(crawl.manifest).toDF("archive_path")
        if is_full_manifest
        else read_manifest(spark, crawl)
    )
    return scan_archives(archives, crawl.prefix, with_heads)


def extract_records(scan: DataFrame) -> DataFrame:
    """Return the record rows of a scan, dropping the status rows and columns."""
    return scan.where(F.col("record_no").isNotNull()).drop(
        "archive_status", "file_bytes"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives under ``folder``, returning one row per record."""
    return extract_records(scan_archives(list_archives(spark, folder), folder))


def read_crawl(spark: SparkSession, crawl: Crawl) -> DataFrame:
    """Read the archives in a manifest range, returning one row per record."""
    return extract_records(scan_crawl(spark, crawl))


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build a byte-range index (:data:`INDEX_SCHEMA`) of the records with a URL in the archives under ``folder``.

    To locate a record, decompress ``byte_length`` bytes from ``byte_offset`` and skip ``skip_bytes`` of the output.
    """
    archives = _repartition_requests(
        list_archives(spark, folder).select("archive_path"), ARCHIVES_PER_TASK
    )
    return _map_read_requests(archives, folder, warc.index_rows, INDEX_SCHEMA)


def look_up_records(index: DataFrame, urls: DataFrame, folder: str) -> DataFrame:
    """Look up the records matching the ``url`` column of ``urls``, reading only their byte ranges."""
    matches = salted_join(
        index,
        urls.select(F.col("url").alias("target_uri")).distinct(),
        ["target_uri"],
        "semi",
    )
    # Group records that start in the same gzip member so they are read in a single pass.
    record_bucket = F.floor(F.col("record_no") / _RECORDS_PER_RANGE).alias("part")
    ranges = matches.groupBy("archive_path", "byte_offset", record_bucket)
    records = F.sort_array(F.collect_set(F.struct("skip_bytes", "record_no"))).alias(
        "records"
    )
    requests = ranges.agg(F.max("byte_length").alias("byte_length"), records).drop(
        "part"
    )
    return _map_read_requests(
        _repartition_requests(requests, RANGES_PER_TASK),
        folder,
        warc.range_rows,
        RECORD_SCHEMA,
    )
