"""Tests for writing WARC archives and reading them by byte range. Embedded and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from linkloom.llm import queries
from linkloom.llm.warc import resolve_payloads, scan_archives, write_archives
from linkloom.llm.warc_frames import Archive
from linkloom.operators.skew import BROADCAST_ROWS
from linkloom.runtime.session import sql_settings
from linkloom.sources.warc import iter_warc_records
from tests.helpers import assert_rows
from tests.llm.samples import PAGE_SCHEMA, make_df_with_conflicting_columns, prose


def make_warc_record(
    body: bytes, record_id: str = "quoted", length: int | None = None
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(body) if length is None else length}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def stored(data: bytes) -> bytes:
    """Wrap ``data`` in an uncompressed gzip member so that embedded members appear verbatim."""
    return gzip.compress(data, compresslevel=0)


def expected_record_metadata(page_id, html, record_type, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize("split_bytes", [37, 10**6])
def test_reads_only_contiguous_records_from_start_of_file(spark, tmp_path, split_bytes):
    expected_records, expected_breaks = [], []
    for kind, encode in (("plain", bytes), ("packed", stored)):
        # Embedded records: a contiguous run, one ending exactly with its outer record, and one with an oversized length.
        embedded_records = [
            encode(make_warc_record(b"x" * 30)) * 6,
            make_warc_record(b"tail")[:-4],
            make_warc_record(b"", length=10**12),
        ]
        bodies = [b"", *embedded_records, b"y" * 400, b"WARC/1."]
        records = [
            encode(make_warc_record(body, str(i))) for i, body in enumerate(bodies)
        ]
        archive_bytes, offsets = b"".join(records), [
            sum(map(len, records[:i])) for i in range(7)
        ]
        assert (
            len(
                list(
                    Archive(io.BytesIO(archive_bytes), len(archive_bytes)).candidates(
                        0, len(archive_bytes)
                    )
                )
            )
            >= len(records) + 6
        )
        truncated = archive_bytes[: offsets[2] - 9]
        with_gap = archive_bytes[: offsets[4]] + b"?" + archive_bytes
        variants = {
            "whole": (archive_bytes, 6),
            "cut": (truncated, 1),
            "gap": (with_gap, 4),
        }
        for name, (content, n_readable) in variants.items():
            (path := tmp_path / f"{kind} {name}%.warc").write_bytes(content)
            expected_records += [
                (f"file:{path}", offsets[i], str(i), bodies[i])
                for i in range(n_readable)
            ]
            expected_breaks += [(f"file:{path}", offsets[n_readable])] * (
                n_readable < 6
            )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "other.txt").write_bytes(b"no archive " + make_warc_record(b"x"))

    scan = scan_archives(spark, str(tmp_path), split_bytes)
    assert_rows(
        scan.records.select("path", "offset", "record_id", "payload"), expected_records
    )
    assert_rows(scan.breaks, [*expected_breaks, (f"file:{tmp_path}/other.txt", 0)])


@pytest.mark.parametrize(("compress", "broadcast_rows"), [(True, 1000), (False, 0)])
def test_edge_case_pages_round_trip_and_revisits_refer_to_min_id(
    spark, output, compress, broadcast_rows
):
    embedded_warc = make_warc_record(b"inner").decode() * 3 + "é"
    long_html = "long " * (4 << 20)
    rows = [
        (5, "http://a/\r\nWARC-Type: x", embedded_warc),
        (2, None, embedded_warc),
        (None, "u", embedded_warc),
    ]
    rows += [(3, "u", None), (4, "", "")]
    rows += [
        (6, "u", "twice"),
        (6, "u", "twice"),
        (6, "u", "other"),
        (None, None, "no id"),
        (7, "u", long_html),
    ]
    with sql_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        write_archives(
            make_df_with_conflicting_columns(spark, rows, PAGE_SCHEMA),
            output,
            compress=compress,
        )
    scan = scan_archives(spark, output)
    responses = [
        (2, embedded_warc),
        (3, None),
        (6, "twice"),
        (6, "other"),
        (None, "no id"),
        (7, long_html),
    ]
    revisits = [
        (5, embedded_warc, 2),
        (None, embedded_warc, 2),
        (4, "", 3),
        (6, "twice", 6),
    ]
    expected = [expected_record_metadata(*row, "response") for row in responses]
    expected += [
        expected_record_metadata(page_id, html, "revisit", canonical_id)
        for page_id, html, canonical_id in revisits
    ]
    assert_rows(resolve_payloads(scan.records), expected)
    assert scan.breaks.isEmpty()

    content = b"".join(path.read_bytes() for path in Path(output).glob("part-*"))
    stream = io.BytesIO(gzip.decompress(content) if compress else content)
    record_headers = [headers for _, headers, _ in iter_warc_records(stream)]
    assert (
        len({headers["WARC-Record-ID"] for headers in record_headers})
        == len(record_headers)
        == len(rows)
    )
    assert "http://a/%0D%0AWARC-Type: x" in {
        headers.get("WARC-Target-URI") for headers in record_headers
    }


def test_deduplicates_hot_payload_but_not_small_payloads(spark, output, as_if_large):
    rows = [
        (1, "u", "tiny"),
        (1, "u", "tiny"),
        *((n, "u", prose(1)) for n in range(10, 70)),
    ]
    write_archives(
        make_df_with_conflicting_columns(spark, rows, PAGE_SCHEMA),
        output,
        least_revisit_bytes=5,
    )
    expected = [
        expected_record_metadata(page_id, html, "response")
        for page_id, _, html in rows[:3]
    ]
    expected += [
        expected_record_metadata(page_id, html, "revisit", 10)
        for page_id, _, html in rows[3:]
    ]
    assert_rows(resolve_payloads(scan_archives(spark, output).records), expected)


def test_empty_input_returns_no_records(spark, output):
    write_archives(make_df_with_conflicting_columns(spark, [], PAGE_SCHEMA), output)
    assert resolve_payloads(scan_archives(spark, output).records).isEmpty()


def test_sample_pages_round_trip(spark, data_dir, corpus):
    rows = corpus.sql(
        "SELECT page_id, html, min(page_id) OVER (PARTITION BY coalesce(html, '')) FROM pages"
    ).fetchall()
    expected = [
        expected_record_metadata(page_id, html, "response")
        for page_id, html, canonical_id in rows
        if page_id == canonical_id
    ]
    expected += [
        expected_record_metadata(page_id, html, "revisit", canonical_id)
        for page_id, html, canonical_id in rows
        if page_id != canonical_id
    ]
    assert_rows(queries.warc_round_trip(spark, data_dir), expected)
