"""Read gzipped WARC files in parallel byte ranges, without an index.

Each task scans its range for the gzip magic bytes and validates candidate offsets by decoding them
as WARC records. It reads the records that start in its range, continuing past the end of the range
to complete the last one.
"""

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailcast.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    SUFFIX,
    base32_sha1,
    resolve_filesystem,
    parse_header,
    parse_records,
)
from retailcast.runtime import task_count

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "http_status": pa.int32(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can appear
# verbatim in such a block, but never for more than this many consecutive bytes.
_MAX_STORED_BLOCK = 65535


class _GzipMember(NamedTuple):
    end: int
    records: list[tuple[dict[str, str], bytes]]


class _ArchiveReader:
    """Finds and decodes gzip members at any offset of a file."""

    def __init__(self, file: pa.NativeFile, size: int):
        self.file, self.size = file, size
        self.window_start, self.window = 0, b""

    def _read(self, offset: int, n_bytes: int) -> bytes:
        stop = min(offset + n_bytes, self.size)
        if offset < self.window_start or stop > self.window_start + len(self.window):
            self.window_start, self.window = offset, self.file.read_at(
                _READ_BYTES, offset
            )
        return self.window[offset - self.window_start : stop - self.window_start]

    def member_at(self, offset: int) -> _GzipMember | None:
        """Return the gzip member at ``offset``, or None if its records or checksum are invalid."""
        decompressor = zlib.decompressobj(31)
        content = bytearray()
        try:
            while not decompressor.eof:
                compressed = self._read(offset, _INFLATE_BYTES)
                content += decompressor.decompress(compressed)
                offset += len(compressed)
                if not compressed or not b"WARC/".startswith(content[:5]):
                    return None
            return _GzipMember(
                offset - len(decompressor.unused_data), parse_records(bytes(content))
            )
        except (zlib.error, ValueError):
            return None

    def candidates(self, start: int, stop: int) -> Iterator[int]:
        """Yield each offset in the range where the gzip magic bytes begin."""
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def entry_point(self, start: int, stop: int) -> int | None:
        """Return the offset of the first verified top-level record in the range, or None.

        To rule out records nested in a payload, consecutive valid members must extend from the
        offset to the end of the file or span more than the maximum stored block size.
        """
        if start == 0:
            return 0
        for candidate in self.candidates(start, stop):
            offset = candidate
            while member := self.member_at(offset):
                offset = member.end
                if offset == self.size or offset - candidate > _MAX_STORED_BLOCK:
                    return candidate
        return None


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _build_record_row(warc_headers: dict[str, str], block: bytes) -> dict:
    status_match = None
    http_headers = {}
    payload = block
    if (
        warc_headers.get("content-type", "").startswith("application/http")
        and b"\r\n\r\n" in block
    ):
        http_headers, payload_start = parse_header(block)
        status_match = _STATUS_LINE.match(block)
        payload = block[payload_start:]
    record = {
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "date": warc_headers.get("warc-date"),
        "url": warc_headers.get("warc-target-uri"),
        "page_id": _parse_long(warc_headers.get(PAGE_ID.lower())),
        "refers_to": _parse_long(warc_headers.get(REFERS_TO_PAGE_ID.lower())),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "http_status": status_match and int(status_match[1]),
        "http_headers": list(http_headers.items()),
    }
    if record["record_type"] == "revisit":
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        n_bytes = _parse_long(http_headers.get("content-length"))
        payload = None
    else:
        digest = base32_sha1(payload)
        n_bytes = len(payload)
    return record | {
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def read_byte_range(path: str, size: int, start: int, stop: int) -> Iterator[dict]:
    """Yield the ``RECORD_SCHEMA`` rows for one byte range of an archive.

    Reading continues up to the next range's entry point. This is normally that range's first
    record. If corruption follows that record too closely for it to be verified as an entry point,
    it is read sequentially as part of this range instead.
    """
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        reader = _ArchiveReader(file, size)
        if (offset := reader.entry_point(start, stop)) is None:
            return
        next_entry_point = reader.entry_point(stop, size) or size
        while offset < next_entry_point:
            if member := reader.member_at(offset):
                end, rows = member.end, [
                    _build_record_row(*record) for record in member.records
                ]
            else:
                valid_offsets = filter(
                    reader.member_at, reader.candidates(offset + 1, next_entry_point)
                )
                end, rows = next(valid_offsets, next_entry_point), [
                    {"record_type": "damaged"}
                ]
            yield from (
                {"path": path, "offset": offset, "length": end - offset} | r
                for r in rows
            )
            offset = end


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for byte_range in batch.to_pylist():
            for row in read_byte_range(**byte_range):
                rows.append(row)
                n_bytes += row["length"] + len(row.get("payload") or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read a WARC file or directory into a DataFrame with one ``RECORD_SCHEMA`` row per record.

    The result does not depend on ``split_bytes``. ``offset`` and ``length`` locate a record's gzip
    member. ``payload`` excludes HTTP headers, and its size and base32 SHA-1 are computed from the
    bytes read. A revisit record has no payload and reports the size and digest of the payload it
    references. ``http_headers`` keys are lowercase. Tasks read at most 128 MB on average,
    regardless of crawl size, to limit recomputation after an executor failure.

    Each contiguous run of unparseable bytes produces one row of type ``damaged``, and reading
    resumes after it. An empty file or directory produces no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    size, start = F.col("size"), F.col("start")
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    ranges_df = (
        files_df.select("path", F.col("length").alias("size"))
        .where(size > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_bytes)))
        )
        .withColumn("stop", F.least(start + split_bytes, size))
        .repartition(max(task_count(spark), math.ceil(total_bytes / _TASK_BYTES)))
    )
    return ranges_df.mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))
