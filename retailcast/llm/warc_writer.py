"""Write web pages to WARC files, deduplicating identical payloads."""

import base64
import datetime
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.batches import configure_arrow_batch_size
from retailcast.llm.expressions import null_to_empty
from retailcast.llm.frames import null_safe_join, materialize
from retailcast.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    SUFFIX,
    header,
    serialize_record,
    resolve_filesystem,
)
from retailcast.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 4
_PAGE_BATCH_SIZE = 256


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with a reference to the ``original`` page, keeping their size.

    ``original`` is null for pages that retain their payload.
    """
    payload = null_to_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    hashed_df = pages_df.select(
        F.struct(page_id.isNull().alias("is_last"), page_id.alias("id"), "url").alias(
            "page"
        ),
        payload.alias("payload"),
        F.octet_length(payload).alias("n_bytes"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals_df = (
        hashed_df.filter(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original.id").eqNullSafe(
        F.col("page.id")
    )
    return null_safe_join(hashed_df, originals_df, ["digest"]).select(
        "page",
        "n_bytes",
        "digest",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record_id(page: dict, digest: bytes) -> str:
    record_hash = hashlib.sha1(
        repr((page["id"], page["url"])).encode() + digest
    ).digest()
    return f"<{uuid.UUID(bytes=record_hash[:16], version=5).urn}>"


def _escape_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_record(row: dict, warc_date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            REFERS_TO_PAGE_ID: original["id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["n_bytes"],
    }
    return serialize_record(
        warc_headers, header("HTTP/1.1 200 OK", http_headers) + (row["payload"] or b"")
    )


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, each as its own gzip member.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the page with the lowest
    ID is stored as a ``response`` and the rest as ``revisit`` records that reference it.
    ``output_dir`` must be new or empty, and on a filesystem that PyArrow can access from every
    executor. Returns each archive's ``path``, ``n_records`` and ``n_bytes``.

    Each task writes a hidden temporary file and renames it based only on its partition ID, so task
    retries do not duplicate records.

    Null HTML is written as an empty payload, and pages are never truncated. A null ID or URL is
    omitted from the header, and null IDs sort last. Rows tied for the lowest ID are all stored as
    responses. Spaces and control characters in URLs are percent-encoded.
    """
    spark = pages_df.sparkSession
    configure_arrow_batch_size(spark)
    if files.exists(spark, output_dir) and files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty, so it is left as it is")
    files.make_folder(spark, output_dir)
    output_dir = files.qualify_path(spark, output_dir)
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        filesystem, root = resolve_filesystem(output_dir)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for batch in itertools.chain([first_batch], batches):
                n_records += len(batch)
                for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                    for row in batch.slice(start, _PAGE_BATCH_SIZE).to_pylist():
                        archive.write(
                            zlib.compress(
                                _build_record(row, warc_date), _COMPRESSION_LEVEL, 31
                            )
                        )
            n_bytes = archive.tell()
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{output_dir}/{filename}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )

    records_df = _deduplicate_payloads(pages_df, min_revisit_bytes)
    archives_df = records_df.mapInArrow(
        write_partition, "path string, n_records long, n_bytes long"
    )
    return materialize(archives_df, "archives")
