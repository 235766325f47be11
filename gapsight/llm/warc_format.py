"""Serialize and parse individual WARC records and detect their boundaries."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Magic bytes that start a record, in plain archives and in those with one gzip member per record.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20

_HEADER = re.compile(rb"WARC/1\.\d\r\n((?:(?:[\w.-]+:|[ \t])[^\r\n]*+\r\n)*+)(\r\n)?")
_FIELD = re.compile(r"^([\w.-]+):[ \t]*([^\r\n]*)", re.MULTILINE)


class Record(NamedTuple):
    """A WARC record: header ``fields`` by lowercase name, content ``block`` and stored ``size``."""

    fields: dict[str, str]
    block: bytes
    size: int

    def payload(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and body, or no headers and the whole block if it is not HTTP."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, body = self.block.partition(_BLANK_LINE)
        return _fields(header), body


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a scheme-qualified path to its file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def open_archive(path: str) -> BinaryIO:
    """Open an archive for random-access reads."""
    file_system, file_path = resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def build_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Build a WARC or HTTP header followed by ``body``, omitting fields that are None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, optionally as a gzip member."""
    record = build_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP) if compress else record


def read_record(archive: BinaryIO, offset: int, compressed: bool) -> Record | None:
    """Read the record at ``offset``, or return None if it is missing, truncated or malformed."""
    if compressed:
        member, size = _decompress_gzip_member(archive, offset)
        record = read_record(io.BytesIO(member), 0, compressed=False)
        return (
            record._replace(size=size)
            if record and record.size == len(member)
            else None
        )

    archive.seek(offset)
    buffer = archive.read(_READ_BYTES)
    while (
        (header := _HEADER.match(buffer))
        and not header[2]
        and b"\n" not in buffer[header.end() :]
    ):
        if not (chunk := archive.read(len(buffer))):
            break
        buffer += chunk
    if not header or not header[2]:
        return None
    fields = _fields(header[1])
    if not re.fullmatch(r"[0-9]{1,15} *", fields.get("content-length", "")):
        return None

    content_length = int(fields["content-length"])
    size = header.end() + content_length + len(_BLANK_LINE)
    if size > len(buffer):
        if offset + size > archive.seek(0, io.SEEK_END):
            return None
        archive.seek(offset)
        buffer = archive.read(size)
    if not buffer.startswith(_BLANK_LINE, header.end() + content_length):
        return None
    return Record(fields, buffer[header.end() : header.end() + content_length], size)


def _decompress_gzip_member(archive: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Return the content (empty if invalid) and stored size of the gzip member at ``offset``."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP)
    chunks = []
    size = 0
    try:
        while not decompressor.eof and (data := archive.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(data))
            size += len(data)
    except zlib.error:
        return b"", 0
    return b"".join(chunks) if decompressor.eof else b"", size - len(
        decompressor.unused_data
    )


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _FIELD.findall(header.decode(errors="replace"))
    }
