"""Executor-side helpers for reading WARC files by byte range: find candidate record offsets and parse the records."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PACKED_BYTES, _BLOCK_BYTES = 8 << 10, 1 << 20


class Frame(NamedTuple):
    """A well-formed WARC record and the offset where the next record would start."""

    headers: dict[str, str]
    block: bytes
    successor: int


class _InvalidRecordError(Exception):
    """Raised when the bytes at an offset are not a complete, valid record."""


class _GzipMember(io.RawIOBase):
    """A stream that decompresses one gzip member. At EOF, ``compressed_file`` is positioned just after the member."""

    def __init__(self, compressed_file: BinaryIO) -> None:
        self._packed = compressed_file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                _PACKED_BYTES
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._packed.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise _InvalidRecordError
        buffer[: len(content)] = content
        return len(content)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields, keyed by lowercase name, and the content length."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _InvalidRecordError
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon or not line.endswith("\r\n"):
            raise _InvalidRecordError
        headers[name := name.lower()] = value.strip(" \t\r\n")
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        raise _InvalidRecordError
    return headers, int(length)


class Archive:
    """A seekable WARC file of ``size`` bytes, either uncompressed or with one gzip member per record."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._is_packed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._file = io.BufferedReader(file, _BLOCK_BYTES)
        self._size = size

    def frame(self, offset: int, with_block: bool) -> Frame | None:
        """Parse the record at ``offset``, or return None if invalid. Memory is bounded when ``with_block`` is false."""
        self._file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMember(self._file))
            if self._is_packed
            else self._file
        )
        chunks = []
        try:
            headers, remaining = _read_header(stream)
            if not (with_block or self._is_packed):
                stream.seek(min(stream.tell() + remaining, self._size))
                remaining = 0
            while remaining and (chunk := stream.read(min(remaining, _BLOCK_BYTES))):
                remaining -= len(chunk)
                if with_block:
                    chunks.append(chunk)
            if stream.read(len(_RECORD_END)) != _RECORD_END or (
                self._is_packed and stream.read(1)
            ):
                return None
        except (_InvalidRecordError, zlib.error):
            return None
        return Frame(headers, b"".join(chunks), self._file.tell())

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, successor)`` for each parseable record starting in the range, even inside a payload."""
        magic = _GZIP_MAGIC if self._is_packed else _RECORD_MAGIC
        self._file.seek(start)
        for match in re.finditer(
            re.escape(magic), self._file.read(stop - start + len(magic) - 1)
        ):
            if frame := self.frame(start + match.start(), with_block=False):
                yield start + match.start(), frame.successor


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first non-candidate offset in each candidate's successor chain, using pointer jumping."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while (last_idx != (jump_idx := last_idx[last_idx])).any():
        last_idx = jump_idx
    return successors[last_idx]
