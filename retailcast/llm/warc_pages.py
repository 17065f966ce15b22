"""Decode WARC records into HTML pages, as a browser would have received them.

Archives store raw HTTP responses, which may be chunked, compressed and in any charset. A revisit
record has no content, only the digest of a payload that is stored elsewhere.
"""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.batches import configure_arrow_batch_size
from retailcast.llm.frames import null_safe_join, materialize

# Limit the decompressed size to guard against decompression bombs.
MAX_INFLATED_BYTES = 128 << 20
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,16}) *(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# zlib wbits values for gzip- or zlib-wrapped data and for raw deflate data, respectively.
_WRAPPED, _BARE = 47, -15


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so an unchunked body is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes | None:
    for wbits in (_WRAPPED, _BARE):
        try:
            content = zlib.decompressobj(wbits).decompress(body, MAX_INFLATED_BYTES + 1)
        except zlib.error:
            continue
        return content if len(content) <= MAX_INFLATED_BYTES else None
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        f"{content_type};{body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    )
    for charset in (*bom_charsets, *declared_charsets):
        try:
            # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
            use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            text = body.decode("cp1252" if use_cp1252 else charset, "replace")
        except (LookupError, UnicodeError):
            continue
        return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def decode_page(payload: bytes | None, headers: dict[str, str]) -> str | None:
    """Decode an HTTP body, or return None if its compression is corrupt or not gzip or deflate.

    Charset precedence is the byte order mark, the Content-Type header, the page's own declaration,
    then UTF-8. Invalid bytes become replacement characters.
    """
    body = payload or b""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk_body(body)
    compression = headers.get("content-encoding", "").lower()
    if compression not in ("", "identity"):
        body = (
            _decompress_body(body)
            if compression in ("deflate", "gzip", "x-gzip")
            else None
        )
    return None if body is None else _decode_body(body, headers.get("content-type", ""))


def restore_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record from ``read_warc``, with decoded ``html``.

    The output has only ``record_id``, ``page_id``, ``url``, ``date``, ``http_status`` and ``html``.
    A revisit takes its HTML from the responses with the same payload digest (the minimum value, if
    their headers make them decode differently), or null if none match.

    A null or empty payload yields an empty page. Duplicate records are preserved.
    """
    configure_arrow_batch_size(records.sparkSession)

    def decode_batch(payloads: pa.Array, headers: pa.Array) -> pa.Array:
        header_dicts = (dict(pairs or ()) for pairs in headers.to_pylist())
        return pa.array(
            map(decode_page, payloads.to_pylist(), header_dicts), pa.string()
        )

    metadata_cols = ("record_id", "page_id", "url", "date", "http_status")
    is_revisit = F.col("record_type") == "revisit"
    html = F.arrow_udf(decode_batch, "string")("payload", "http_headers").alias("html")
    page_records = records.filter(F.col("record_type").isin("response", "revisit"))
    pages = materialize(
        page_records.select(*metadata_cols, "record_type", "payload_digest", html),
        "pages",
    )
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit).drop("html")
    html_by_digest = (
        null_safe_join(
            responses,
            revisits.select("payload_digest").distinct(),
            ["payload_digest"],
            "semi",
        )
        .groupBy("payload_digest")
        .agg(F.min("html").alias("html"))
    )
    resolved_revisits = null_safe_join(revisits, html_by_digest, ["payload_digest"])
    return responses.unionByName(resolved_revisits).select(*metadata_cols, "html")
