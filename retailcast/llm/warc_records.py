"""Serialize and parse WARC records (ISO 28500), and resolve archive filesystems."""

import base64
import hashlib
import re
from urllib.parse import quote

from pyarrow import fs

SUFFIX = ".warc.gz"
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_END_OF_HEADER = b"\r\n\r\n"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def base32_sha1(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest that identifies a WARC payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(first_line: str, fields: dict[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    return (
        header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _END_OF_HEADER
    )


def parse_header(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body.

    Field names are lowercased. Raises ``ValueError`` if the header is unterminated.
    """
    end = data.index(_END_OF_HEADER, start)
    text = re.sub("\r\n[ \t]+", " ", data[start:end].decode(errors="replace"))
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + 4


def parse_records(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Parse WARC records into pairs of header fields and content block.

    Raises ``ValueError`` if any record is malformed.
    """
    records, start = [], 0
    while start < len(data) or not records:
        if not data.startswith(b"WARC/", start):
            raise ValueError("Not a WARC record")
        fields, block_start = parse_header(data, start)
        block_end = block_start + int(fields.get("content-length", ""))
        if block_end < block_start or not data.startswith(_END_OF_HEADER, block_end):
            raise ValueError("The record's length is wrong")
        records.append((fields, data[block_start:block_end]))
        start = block_end + len(_END_OF_HEADER)
    return records
