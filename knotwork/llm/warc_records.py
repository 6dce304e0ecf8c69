"""Read and write individual WARC (ISO 28500) records, either uncompressed or as one gzip member each."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")
INFLATE_BYTES = 2**13
COMPRESSION_LEVEL = 4


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, percent-encoding control characters in field values to prevent header injection."""
    escaped = {
        name: re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), text)
        for name, text in fields.items()
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in (escaped | {"Content-Length": len(block)}).items()
    )
    record = b"".join([VERSION_LINES[-1], header.encode(), b"\r\n", block, BLANK_LINE])
    return (
        zlib.compress(record, COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)
        if compress
        else record
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one complete record into its header fields, keyed by lowercase name, and its content block."""
    stream = io.BytesIO(
        gzip.decompress(record) if record.startswith(GZIP_MAGIC) else record
    )
    fields = _read_header_fields(stream)
    if fields:
        block = stream.read(int(fields["content-length"]))
        if stream.read() == BLANK_LINE:
            return fields, block
    raise ValueError(
        "Each gzip member of an archive must hold exactly one well-formed record."
    )


def find_record_end(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the record starting at `offset`, or None if no valid record starts there."""
    stream.seek(offset)
    if compressed:
        return _find_gzip_member_end(stream)
    fields = _read_header_fields(stream)
    end = fields and stream.tell() + int(fields["content-length"]) + len(BLANK_LINE)
    if not end or end > file_size:
        return None
    stream.seek(end - len(BLANK_LINE))
    return end if stream.read(len(BLANK_LINE)) == BLANK_LINE else None


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        return None
    fields, name = {}, None
    while True:
        line = stream.readline()
        if match := HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            is_complete = line == b"\r\n" and re.fullmatch(
                "[0-9]{1,18}", fields.get("content-length", "")
            )
            return fields if is_complete else None


def _find_gzip_member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    while (
        not decompressor.eof
        and PLAIN_MAGIC.startswith(prefix)
        and (chunk := stream.read(INFLATE_BYTES))
    ):
        try:
            prefix += decompressor.decompress(chunk)[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
    return (
        stream.tell() - len(decompressor.unused_data)
        if decompressor.eof and prefix == PLAIN_MAGIC
        else None
    )
