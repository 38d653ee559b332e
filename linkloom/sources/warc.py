"""Executor-side archive scanning: list directories, decompress gzip files and parse WARC/1.0 records.

Files are streamed and batches are bounded, so a task's memory usage does not depend on archive size.
This module has no imports from the package, so Spark can serialize it by value with the task.
"""

from __future__ import annotations

import io
import re
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

_LINE_END = b"\r\n"
_VERSION_LINE = b"WARC/1.0" + _LINE_END
RECORD_END = 2 * _LINE_END
_CHUNK_BYTES = 8 << 20
# Unused input is copied at the end of each gzip member, so read compressed data in small chunks.
_COMPRESSED_CHUNK_BYTES = 8 << 10
_GZIP_FORMAT = zlib.MAX_WBITS | 16
# Marker and checksum files that Hadoop writes alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_ROW_BYTES = 256


class FramingError(ValueError):
    """Raised when the decompressed bytes are not a sequence of complete records."""


_CORRUPTION_ERRORS = (FramingError, EOFError, zlib.error)


class _GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members, returning all data up to the first corrupt byte.

    The ``(decompressed, compressed)`` end offsets of each valid member are appended to ``member_ends``.
    """

    def __init__(
        self, compressed: BinaryIO, member_ends: deque[tuple[int, int]] | None = None
    ) -> None:
        self._pieces = self._inflate(compressed, member_ends or deque(maxlen=0))
        self._unread = memoryview(b"")

    @staticmethod
    def _inflate(
        compressed: BinaryIO, member_ends: deque[tuple[int, int]]
    ) -> Iterator[bytes]:
        decompressor, bytes_in, bytes_out = None, 0, 0
        while chunk := compressed.read(_COMPRESSED_CHUNK_BYTES):
            bytes_in += len(chunk)
            while chunk:
                saved_state = decompressor and decompressor.copy()
                decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
                try:
                    content = decompressor.decompress(chunk)
                except zlib.error:
                    # A failed call returns no partial output, so replay the chunk byte by byte.
                    replay = saved_state or zlib.decompressobj(_GZIP_FORMAT)
                    yield from (
                        replay.decompress(chunk[i : i + 1]) for i in range(len(chunk))
                    )
                    raise
                bytes_out, chunk = bytes_out + len(content), decompressor.unused_data
                if decompressor.eof:
                    member_ends.append((bytes_out, bytes_in - len(chunk)))
                    decompressor = None
                yield content
        if decompressor:
            raise EOFError("gzip member is cut short")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(unread), len(buffer))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def _read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    lines, headers = [_VERSION_LINE], {}
    while (line := stream.readline()) != _LINE_END:
        name, separator, value = (
            line.removesuffix(_LINE_END).decode(errors="replace").partition(": ")
        )
        if not separator or not line.endswith(_LINE_END):
            raise FramingError("broken header line")
        headers[name] = value
        lines.append(line)
    return b"".join([*lines, _LINE_END]), headers


def _read_chunks(stream: BinaryIO, num_bytes: int) -> Iterator[bytes]:
    while num_bytes:
        if not (chunk := stream.read(min(num_bytes, _CHUNK_BYTES))):
            raise FramingError("body is cut short")
        num_bytes -= len(chunk)
        yield chunk


def iter_warc_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield each record's raw header, parsed header fields and body. The body may contain arbitrary bytes."""
    while line := stream.readline(len(_VERSION_LINE)):
        if line != _VERSION_LINE:
            raise FramingError("no version line")
        head, headers = _read_head(stream)
        if not re.fullmatch("[0-9]{1,64}", length := headers.get("Content-Length", "")):
            raise FramingError("no usable Content-Length")
        yield head, headers, b"".join(_read_chunks(stream, int(length)))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise FramingError("no record end")


def _build_record_row(
    archive_path: str, record_no: int, head: bytes, headers: dict[str, str], body: bytes
) -> dict:
    return {
        "archive_path": archive_path,
        "record_no": record_no,
        "warc_type": headers.get("WARC-Type"),
        "target_uri": headers.get("WARC-Target-URI"),
        "content_type": headers.get("Content-Type"),
        "head": head,
        "payload": body,
    }


def archive_rows(fs: FileSystem, root: str, archive_path: str) -> Iterator[dict]:
    """Yield one row per complete record, followed by a status row for the archive.

    Non-canonical paths, which would resolve to a different name, are reported as missing. Only data
    corruption errors are caught; a storage error fails the task so that Spark retries it.
    """
    is_noncanonical = "\0" in archive_path or not {"", ".", ".."}.isdisjoint(
        archive_path.split("/")
    )
    if (
        is_noncanonical
        or not (info := fs.get_file_info(f"{root}/{archive_path}")).is_file
    ):
        yield {"archive_path": archive_path, "archive_status": "missing"}
        return
    count, status = 0, "damaged"
    with fs.open_input_stream(
        info.path, compression=None, buffer_size=_CHUNK_BYTES
    ) as raw, suppress(*_CORRUPTION_ERRORS):
        for count, record in enumerate(
            iter_warc_records(io.BufferedReader(_GzipMemberReader(raw))), 1
        ):
            yield _build_record_row(archive_path, count - 1, *record)
        status = "ok" if count else "damaged"
    yield {
        "archive_path": archive_path,
        "archive_status": status,
        "file_bytes": info.size,
    }


def index_rows(fs: FileSystem, root: str, archive_path: str) -> Iterator[dict]:
    """For each complete record with a URL, yield the byte range of its gzip members and its offset in the first."""
    path = f"{root}/{archive_path}"
    member_ends = deque([(0, 0)])
    pending = deque()

    def flush_index_rows() -> Iterator[dict]:
        while pending and pending[0][-1] <= member_ends[-1][0]:
            record_no, target_uri, start, stop = pending.popleft()
            while member_ends[1][0] <= start:
                member_ends.popleft()
            (member_start, offset), (_, end) = (
                member_ends[0],
                member_ends[bisect_left(member_ends, (stop, 0))],
            )
            if target_uri is not None:
                byte_range = {
                    "byte_offset": offset,
                    "byte_length": end - offset,
                    "skip_bytes": start - member_start,
                }
                yield {
                    "archive_path": archive_path,
                    "record_no": record_no,
                    "target_uri": target_uri,
                    **byte_range,
                }

    with fs.open_input_stream(path, compression=None, buffer_size=_CHUNK_BYTES) as raw:
        stream, start = io.BufferedReader(_GzipMemberReader(raw, member_ends)), 0
        with suppress(*_CORRUPTION_ERRORS):
            for record_no, (head, headers, body) in enumerate(
                iter_warc_records(stream)
            ):
                pending.append(
                    (
                        record_no,
                        headers.get("WARC-Target-URI"),
                        start,
                        start + len(head) + len(body),
                    )
                )
                start += len(head) + len(body) + len(RECORD_END)
                yield from flush_index_rows()
        # The gzip member containing the last complete record may be valid even if its WARC framing is not.
        with suppress(*_CORRUPTION_ERRORS):
            while pending and member_ends[-1][0] < pending[-1][-1] and stream.read1():
                pass
    member_ends.append((max(start, member_ends[-1][0]), fs.get_file_info(path).size))
    yield from flush_index_rows()


def range_rows(
    fs: FileSystem,
    root: str,
    archive_path: str,
    byte_offset: int,
    byte_length: int,
    records: list[dict],
) -> Iterator[dict]:
    """Read ``records`` from a single byte range. Entries have ``skip_bytes`` and ``record_no``, in file order."""
    with fs.open_input_file(f"{root}/{archive_path}") as file:
        compressed = pa.BufferedInputStream(
            file.get_stream(byte_offset, byte_length), min(byte_length, _CHUNK_BYTES)
        )
        stream, position = io.BufferedReader(_GzipMemberReader(compressed)), 0
        for record in records:
            deque(_read_chunks(stream, record["skip_bytes"] - position), maxlen=0)
            head, headers, body = next(iter_warc_records(stream))
            position = record["skip_bytes"] + len(head) + len(body)
            yield _build_record_row(
                archive_path, record["record_no"], head, headers, body
            )


def listing_rows(
    fs: FileSystem, root: str, archive_path: str, max_folders: int
) -> Iterator[dict]:
    """List the files under ``archive_path``, visiting at most ``max_folders`` directories.

    Directories still pending at that limit are yielded without a size.
    """
    folders = deque([archive_path])
    for _ in range(max_folders):
        for info in (
            fs.get_file_info(FileSelector(f"{root}/{folders.popleft()}".rstrip("/")))
            if folders
            else ()
        ):
            if info.type == FileType.Directory:
                folders.append(info.path[len(root) + 1 :])
            elif not _METADATA_FILE_PATTERN.fullmatch(info.base_name):
                yield {
                    "archive_path": info.path[len(root) + 1 :],
                    "file_bytes": info.size or 0,
                }
    yield from ({"archive_path": folder} for folder in folders)


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += (
            _ROW_BYTES + len(row.get("head", b"")) + len(row.get("payload", b""))
        )
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
