"""Builders for synthetic pages, records and archives used in tests."""

from __future__ import annotations

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.archives import Crawl
from linkloom.sources.tables import SCHEMAS
from tests.helpers import frame

JSON = "application/json"


def day(day_of_month: int, month: int = 3, hour: int = 12) -> datetime:
    return datetime(2025, month, day_of_month, hour, tzinfo=UTC)


def make_link_entries(links: list | None) -> list | None:
    """Build link entries, expanding plain strings into anchor links."""
    if links is None:
        return None
    return [
        {"path": "A@/href", "url": link} if isinstance(link, str) else link
        for link in links
    ]


def make_page_row(
    record_id: int,
    url: str | None,
    links: list | None,
    fetched_at: datetime | None = None,
    crawl="c1",
    status=200,
) -> tuple:
    """Build a ``wat_pages`` row."""
    return record_id, crawl, fetched_at, url, status, make_link_entries(links)


def make_pages_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, rows, SCHEMAS["wat_pages"])


def make_wat_envelope(url: object, links: object) -> bytes:
    """Build a WAT body with arbitrary JSON values as its URL and links."""
    metadata = {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": links}}}
    envelope = {
        "WARC-Header-Metadata": {"WARC-Target-URI": url},
        "Payload-Metadata": metadata,
    }
    return json.dumps({"Envelope": envelope}).encode()


def make_wat_body(url: str | None, links: list | None) -> bytes:
    return make_wat_envelope(url, make_link_entries(links))


def make_record_row(
    record_id: int,
    body: bytes,
    fetched_at: datetime | None = None,
    content_type: str | None = JSON,
    file="f",
) -> tuple:
    """Build a ``wat_records`` row."""
    return record_id, file, record_id, fetched_at, content_type, body


def make_records_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, rows, SCHEMAS["wat_records"])


def framed(body: bytes, content_type: str = JSON, url: str | None = None) -> bytes:
    """Build a single uncompressed WARC record."""
    headers = f"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Type: {content_type}\r\nContent-Length: {len(body)}\r\n"
    uri_header = "" if url is None else f"WARC-Target-URI: {url}\r\n"
    return f"{headers}{uri_header}\r\n".encode() + body + b"\r\n\r\n"


def make_archive(*bodies: bytes) -> bytes:
    """Build an archive with one gzip member per JSON record."""
    return b"".join(gzip.compress(framed(body)) for body in bodies)


def write_crawl(
    directory: Path,
    archives: dict[str, bytes],
    manifest_entries: list[str] | None = None,
) -> Crawl:
    """Write the archives and a manifest, which by default lists each archive once."""
    for name, content in archives.items():
        path = directory / "archives" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    (directory / "manifest.txt").write_text(
        "".join(
            f"{name}\n"
            for name in (archives if manifest_entries is None else manifest_entries)
        )
    )
    return Crawl(str(directory / "manifest.txt"), str(directory / "archives"))


def read_output_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files in a text output directory, in filename order."""
    return [
        line
        for path in sorted(Path(directory).glob("part-*"))
        for line in path.read_text().split("\n")[:-1]
    ]
