"""The bytes of WARC 1.1 records (ISO 28500), plain or as one gzip member each. For use inside tasks."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 24

_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER_LINES = re.compile(rb"(?:(?:[\w.-]+:|[ \t])[^\r\n]*+\r\n)*+")
_PARTIAL_LINE = re.compile(rb"[^\r\n]*+\r?")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INITIAL_READ_BYTES = 1 << 12
_READ_AHEAD_BYTES = 1 << 16


class Record(NamedTuple):
    """A record's header fields by lower-case name, and its block, split into any HTTP head and the payload."""

    fields: dict[str, str]
    http_head: str | None
    payload: bytes


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Null fields are left out. Line breaks in a value are percent-encoded, so that it cannot add fields of its own."""
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([VERSION_LINE, header.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def decode_record(record: bytes) -> Record:
    header, _, block = record[: -len(BLANK_LINE)].partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, block)
    http_head, _, payload = block.partition(BLANK_LINE)
    return Record(fields, http_head.decode("latin-1"), payload)


class Split:
    """A byte range of an archive, held in memory. A record that begins in it may end beyond it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file = file
        self.start = start
        self.end = end
        self.file_size = file.size()
        self.is_gzip = bool(_GZIP_MAGIC.match(file.read_at(3, 0)))
        self.data = file.read_at(end - start + _READ_AHEAD_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """The offset and the successor's offset of all that looks like a record here, inside payloads as well."""
        for magic in (_GZIP_MAGIC if self.is_gzip else _PLAIN_MAGIC).finditer(
            self.data
        ):
            offset = self.start + magic.start()
            if offset >= self.end:
                return
            if successor := (
                self._gzip_end(offset) if self.is_gzip else self._plain_end(offset)
            ):
                yield offset, successor

    def record(self, offset: int, successor: int) -> Record:
        stored = self._read(offset, successor - offset)
        return decode_record(
            zlib.decompress(stored, _GZIP_WBITS) if self.is_gzip else stored
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + length]
        return self.file.read_at(length, offset) if offset < self.file_size else b""

    def _plain_end(self, offset: int) -> int | None:
        head = self._read(offset, _INITIAL_READ_BYTES)
        while _is_partial_header(head) and len(head) < min(
            MAX_HEADER_BYTES, self.file_size - offset
        ):
            head = self._read(offset, 2 * len(head))
        length = _parse_record_length(head)
        is_closed = (
            length
            and self._read(offset + length - len(BLANK_LINE), len(BLANK_LINE))
            == BLANK_LINE
        )
        return offset + length if is_closed else None

    def _gzip_end(self, offset: int) -> int | None:
        """Inflate a member to find its end, keeping only the header. It must hold exactly one record."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        inflated = 0
        while not inflater.eof and (piece := self._read(offset, _INITIAL_READ_BYTES)):
            try:
                more = inflater.decompress(piece)
            except zlib.error:
                return None
            if len(head) < MAX_HEADER_BYTES and BLANK_LINE not in head:
                head += more
            offset = offset + len(piece)
            inflated = inflated + len(more)
        return (
            offset - len(inflater.unused_data)
            if inflater.eof and _parse_record_length(head) == inflated
            else None
        )


def _is_partial_header(head: bytes) -> bool:
    return bool(
        _PARTIAL_LINE.fullmatch(
            head, _HEADER_LINES.match(head, len(VERSION_LINE)).end()
        )
    )


def _parse_record_length(head: bytes) -> int | None:
    """The length of the whole record that begins with these bytes, or null if they are no record header."""
    header_end = _HEADER_LINES.match(head, len(VERSION_LINE)).end()
    declared = _CONTENT_LENGTH.search(head, 0, header_end)
    if declared and _PLAIN_MAGIC.match(head) and head.startswith(b"\r\n", header_end):
        return header_end + len(b"\r\n") + int(declared[1]) + len(BLANK_LINE)
    return None
