"""Write pages as WARC archives, and read archives of any size in parallel by byte range.

A task starting mid-file cannot distinguish a real record from one embedded in a payload, so tasks only emit
candidates, each with the offset of its successor. The real records are those reachable from offset 0.
Pointer jumping finds them, first within each split and then across splits, in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, map_batches
from linkloom.llm.tables import (
    filter_by_verdicts,
    mark_first_per_group,
    snapshot_with_row_ids,
    row_key,
)
from linkloom.llm.warc_frames import Archive, find_chain_ends
from linkloom.operators.skew import salted_join
from linkloom.runtime import files
from linkloom.runtime.scratch import cleaned_up, materialize, snapshot
from linkloom.sinks.archives import write_records
from linkloom.sources.stores import Store

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, headers map<string, string>, "
    "http_head binary, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_SPLITS_PER_TASK = 32
_BATCH_BYTES = 4 << 20


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 digest in WARC format: 32 uppercase Base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit("(.{10})"))
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(*key: Column | str) -> Column:
    digest = F.md5(F.struct(*key).cast("string"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(
    headers: dict[str, Column], payload: Column, date: datetime
) -> Column:
    """Format a row with ``row_key``, ``url``, ``size`` and ``digest`` as a WARC record, omitting null headers."""
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    http_head = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    headers = headers | {
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Page-ID": F.col("row_key.id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.octet_length(payload),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    warc_head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *header_lines)
    return F.concat(warc_head, F.lit("\r\n\r\n"), http_head, payload).alias("record")


@cleaned_up()
def write_archives(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory. ``date`` defaults to the current time.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls
    last) becomes the response and the rest, including exact duplicate rows, become revisits of it. Null HTML
    is written as an empty payload, the header for a null URL or id is omitted, and line breaks in URLs are
    percent-encoded. Pages are never truncated, and empty input produces no records.
    """
    df = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = row_key("page_id", ["url", "html"])
    metadata_columns = {
        "row_key": key,
        "size": F.octet_length("html"),
        "digest": base32_sha1("html"),
    }
    is_small = F.col("size") < least_revisit_bytes
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed = (
        df.withColumns(metadata_columns)
        .filter(~is_small)
        .withColumn("html", F.unhex(F.sha2("html", 256)))
    )
    marked = materialize(
        mark_first_per_group(snapshot_with_row_ids(hashed), "html").drop("html")
    )

    # Only small payloads can yield duplicate responses. They are never referenced, so their ids can be made unique.
    response_id = F.when(
        is_small, _record_id("row_key", F.monotonically_increasing_id())
    ).otherwise(_record_id("row_key"))
    response_headers = {"WARC-Type": F.lit("response"), "WARC-Record-ID": response_id}
    revisit_headers = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Record-ID": _record_id("row_key", "serial"),
        "WARC-Refers-To": _record_id("first_key"),
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
    }
    date = date or datetime.now(UTC)
    responses = (
        filter_by_verdicts(df, key, marked)
        .withColumns(metadata_columns)
        .select(_format_record(response_headers, F.col("html"), date))
    )
    revisits = marked.filter(~F.col("kept")).select(
        _format_record(revisit_headers, F.lit(""), date)
    )
    write_records(responses.union(revisits), path, gzip_level=1 if compress else None)


def _open_splits(
    batches: Iterable[pa.RecordBatch], store: Store
) -> Iterator[tuple[Archive, dict]]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with store.fs.open_input_file(store.path(split["path"])) as file:
            yield Archive(file, split["length"]), split


def find_candidate_records(splits: DataFrame, store: Store) -> DataFrame:
    """Return ``(path, length, offset, successor, exit)`` per candidate record; its chain leaves the split at ``exit``."""

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for archive, split in _open_splits(batches, store):
            if candidates := list(archive.candidates(split["start"], split["stop"])):
                links = np.array(candidates).T
                yield [split["path"]] * len(candidates), [split["length"]] * len(
                    candidates
                ), *links, find_chain_ends(*links)

    return map_batches(
        splits,
        scan_splits,
        "path string, length long, offset long, successor long, exit long",
    )


def find_reachable_offsets(candidates: DataFrame, archives: DataFrame) -> DataFrame:
    """Return ``(path, length, offset, is_record)`` wherever a file's record chain enters a split or is broken.

    Each pointer-jumping iteration marks the targets of reached offsets, then doubles every pointer's jump distance.
    """
    next_offset = F.when(F.col("exit") < F.col("length"), F.col("exit"))
    pointers = candidates.select(
        "path", "offset", next_offset.alias("jump"), F.lit(True).alias("is_record")
    )
    exits = candidates.select("path", "length", next_offset.alias("offset")).dropna()
    targets = exits.union(archives.select("path", "length", F.lit(0))).distinct()
    entry_points = targets.join(pointers, ["path", "offset"], "left")
    n_unfinished = F.count_if((F.col("offset") == 0) & F.col("jump").isNotNull())
    state = snapshot(
        entry_points.fillna(False).withColumn("reached", F.col("offset") == 0),
        unfinished=n_unfinished,
    )
    while state.metrics["unfinished"]:
        reached_targets = state.df.filter("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("marked")
        )
        next_hops = state.df.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        updated = state.df.join(reached_targets, ["path", "offset"], "left").join(
            next_hops, ["path", "jump"], "left"
        )
        updated = updated.withColumns(
            {"jump": F.col("further"), "reached": F.coalesce("marked", "reached")}
        )
        prev_state = state
        state = snapshot(updated.select(*state.df.columns), unfinished=n_unfinished)
        prev_state.drop()
    return state.df.filter("reached").select("path", "length", "offset", "is_record")


def _read_records(splits: DataFrame, store: Store) -> DataFrame:
    """Read the records from splits whose ``start`` is a verified record boundary."""

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive, split in _open_splits(batches, store):
            offset = split["start"]
            while offset < split["stop"] and (
                frame := archive.frame(offset, with_block=True)
            ):
                http_head, separator, payload = frame.block.partition(b"\r\n\r\n")
                if not (
                    separator
                    and frame.headers.get("content-type", "").startswith(
                        "application/http"
                    )
                ):
                    http_head, payload = None, frame.block
                header_values = map(
                    frame.headers.get,
                    ("warc-type", "warc-record-id", "warc-target-uri"),
                )
                rows.append(
                    (
                        split["path"],
                        offset,
                        *header_values,
                        frame.headers,
                        http_head,
                        payload,
                    )
                )
                buffered_bytes += len(frame.block) + frame.successor - offset
                offset = frame.successor
                if buffered_bytes >= _BATCH_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)

    return map_batches(splits, read_splits, RECORD_SCHEMA)


@dataclass(frozen=True)
class ScanResult:
    """Parsed ``records`` with :data:`RECORD_SCHEMA`, and ``breaks`` with the ``(path, offset)`` where a file is corrupt."""

    records: DataFrame
    breaks: DataFrame


def scan_archives(
    spark: SparkSession, path: str, split_bytes: int = 4 << 20
) -> ScanResult:
    """Read a directory of WARC files, uncompressed or with one gzip member per record, in splits of ``split_bytes``.

    A record belongs to the split in which it starts and may be of any length. A corrupt file yields the
    records before the corruption, and an empty file yields none. Header names are lowercased, and the
    ``payload`` of an HTTP message is its raw body, as stored.
    """
    store = Store.of(spark, files.qualify_path(spark, path))
    file_listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    archives = snapshot(
        file_listing, splits=F.sum(F.ceil(F.col("length") / split_bytes))
    )
    n_splits = archives.metrics["splits"] or 1
    n_partitions = min(
        n_splits,
        max(2 * spark.sparkContext.defaultParallelism, n_splits // _SPLITS_PER_TASK),
    )

    def build_splits(starts: DataFrame) -> DataFrame:
        stop = F.least(
            F.col("start") - F.col("start") % split_bytes + split_bytes, "length"
        )
        return starts.select("path", "length", "start", stop.alias("stop")).repartition(
            n_partitions
        )

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    candidates = snapshot(
        find_candidate_records(
            build_splits(archives.df.withColumn("start", starts)), store
        )
    )
    entry_points = find_reachable_offsets(candidates.df, archives.df)
    candidates.drop()
    records = _read_records(
        build_splits(
            entry_points.filter("is_record").withColumnRenamed("offset", "start")
        ),
        store,
    )
    return ScanResult(
        records, entry_points.filter(~F.col("is_record")).select("path", "offset")
    )


def resolve_payloads(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for :func:`write_archives` records.

    Size and digest are computed from the stored payload. Revisits use the payload of the response they reference.
    """
    metadata = snapshot(
        records.select(
            F.col("headers")["page-id"].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            base32_sha1("payload").alias("payload_digest"),
            "record_type",
            F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias(
                "response_id"
            ),
        )
    ).df
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = salted_join(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
