"""Locate and parse WARC records (ISO 28500) by offset in an uncompressed or per-record gzipped archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

RECORD_END = "\r\n\r\n"
_BLANK_LINE = RECORD_END.encode()
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = rb"WARC/1\.[01]\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+)"
_HEADER = re.compile(_HEADER_LINES + rb"\r\n")
_PARTIAL_HEADER = re.compile(_HEADER_LINES + rb"[^\n]*")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_HEADER_BYTES = (1 << 10, 1 << 16, 1 << 24)
_INFLATE_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record with lowercase header names. The payload is the HTTP body, or the whole block if it is not HTTP."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


class ArchiveRange:
    """Reader for an archive's byte range from ``start`` to ``stop``. Records that start in it may extend past it."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._compressed = self._fetch(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._held = self._fetch(start, stop - start + _INFLATE_BYTES)

    def close(self) -> None:
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record, including those embedded in a payload."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self._held):
            offset = self._start + match.start()
            if offset < self._stop and (successor := self.successor(offset)):
                yield offset, successor

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if no complete record starts there."""
        return self._member_end(offset) if self._compressed else self._plain_end(offset)

    def record(self, offset: int, successor: int) -> Record | None:
        """Parse the record between two offsets. Return None unless they span exactly one record."""
        data = self._read(offset, successor - offset)
        data = zlib.decompress(data, wbits=31) if self._compressed else data
        header_match = _HEADER.match(data)
        if _record_length(header_match) != len(data):
            return None
        headers = _parse_header_fields(header_match[1])
        block = data[header_match.end() : -len(_BLANK_LINE)]
        if (
            not headers.get("content-type", "").startswith("application/http")
            or _BLANK_LINE not in block
        ):
            return Record(headers, {}, block)
        http_header, _, body = block.partition(_BLANK_LINE)
        return Record(
            headers, _parse_header_fields(http_header.partition(b"\r\n")[2]), body
        )

    def _plain_end(self, offset: int) -> int | None:
        for length in _HEADER_BYTES:
            prefix = self._read(offset, length)
            if _BLANK_LINE in prefix or not _PARTIAL_HEADER.fullmatch(prefix):
                break
        length = _record_length(_HEADER.match(prefix))
        is_terminated = (
            length
            and self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return offset + length if is_terminated else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            while not decompressor.eof and (data := self._read(offset, _INFLATE_BYTES)):
                decompressor.decompress(data)
                offset += len(data)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        is_buffered = min(offset + length, self._size) <= self._start + len(self._held)
        return (
            self._held[buffer_offset : buffer_offset + length]
            if is_buffered
            else self._fetch(offset, length)
        )

    def _fetch(self, offset: int, length: int) -> bytes:
        return (
            self._file.read_at(min(length, self._size - offset), offset)
            if offset < self._size
            else b""
        )


def _record_length(header_match: re.Match | None) -> int | None:
    length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
    return length_match and header_match.end() + int(length_match[1]) + len(_BLANK_LINE)


def _parse_header_fields(lines: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
