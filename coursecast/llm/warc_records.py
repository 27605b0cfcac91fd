"""Serialize and parse single WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes for uncompressed records and gzip members, and the header and record terminator.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

MAX_HEADER_BYTES = 1 << 22
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 4096
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,15}")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and end offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting None fields, and gzip it unless `gzip_level` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_record(
    stream: BinaryIO,
    offset: int,
    file_size: int,
    is_gzipped: bool,
    *,
    content: bool = True,
) -> Record | None:
    """Read the record at `offset`, or return None if no complete record starts there.

    If `content` is False, only `successor` is valid and memory use does not grow with record size.
    """
    stream.seek(offset)
    return (
        _read_gzip_record(stream, content)
        if is_gzipped
        else _read_plain_record(stream, file_size, content)
    )


def _read_plain_record(
    stream: BinaryIO, stream_size: int, content: bool
) -> Record | None:
    offset = stream.tell()
    buffer = stream.read(_READ_CHUNK_BYTES)
    if not buffer.startswith((PLAIN_MAGIC + b"0\r\n", PLAIN_MAGIC + b"1\r\n")):
        return None
    while (header_length := buffer.find(BLANK_LINE)) < 0:
        chunk = stream.read(len(buffer))
        if not chunk or len(buffer) >= MAX_HEADER_BYTES:
            return None
        buffer += chunk
    lines = _FOLDED_LINE_PATTERN.sub(
        " ", buffer[:header_length].decode(errors="replace")
    ).split("\r\n")
    split_lines = (line.partition(":") for line in lines[1:])
    fields = {
        name.strip().lower(): value.strip(" \t") for name, _, value in split_lines
    }
    if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return None

    block_start = offset + header_length + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if block_end + len(BLANK_LINE) > stream_size:
        return None
    stream.seek(block_start if content else block_end)
    block = stream.read(block_end - stream.tell())
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    return Record(fields, block, stream.tell())


def _read_gzip_record(stream: BinaryIO, content: bool) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    decompressed = bytearray()
    while not decompressor.eof:
        compressed = stream.read(_READ_CHUNK_BYTES)
        try:
            decompressed += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not PLAIN_MAGIC.startswith(
            decompressed[: len(PLAIN_MAGIC)]
        ):
            return None
        if not content:
            del decompressed[len(PLAIN_MAGIC) :]
    successor = stream.tell() - len(decompressor.unused_data)
    if not content:
        return Record({}, b"", successor)
    record = _read_plain_record(io.BytesIO(decompressed), len(decompressed), content)
    if record is None or record.successor != len(decompressed):
        return None
    return record._replace(successor=successor)
