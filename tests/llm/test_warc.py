"""Tests for writing and splitting WARC files, using synthetic pages and some corrupted archives."""

import gzip
import random
import zlib
from collections import Counter

import pytest

from retailcast.llm import warc_pages, warc_reader
from retailcast.llm.warc_pages import decode_page, restore_pages
from retailcast.llm.warc_reader import read_byte_range, read_warc
from retailcast.llm.warc_records import base32_sha1, serialize_record, parse_records
from retailcast.llm.warc_writer import write_warc
from tests.llm.corpus import generate_random_text, add_conflicting_columns

PAGES = [
    (5, "http://example.org/a b\r\nWARC-Type: fake", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (3, None, "same"),
    (3, None, "same"),
    (9, "http://example.org/9", "same"),
    (None, "http://example.org/no-id", "same"),
    (None, "http://example.org/alone", "alone"),
    (-1, "http://example.org/null", None),
    (2, "http://example.org/empty", ""),
    (7, "http://example.org/long", generate_random_text(0, 300_000)),
    *(
        (n, f"http://example.org/{n}", generate_random_text(n % 150, 200))
        for n in range(100, 400)
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    pages_df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return add_conflicting_columns(pages_df, "digest", "payload", "original")


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return gzip.compress(serialize_record({"WARC-Type": "resource"}, block), level)


def read_in_splits(path, split_bytes: int) -> list[dict]:
    size = path.stat().st_size
    ranges = (
        (start, min(start + split_bytes, size)) for start in range(0, size, split_bytes)
    )
    return [
        row
        for start, stop in ranges
        for row in read_byte_range(str(path), size, start, stop)
    ]


def test_pages_round_trip_at_any_split_size(spark, pages, tmp_path):
    output_dir = tmp_path / "a crawl"
    archives = write_warc(pages, str(output_dir)).collect()
    assert sum(archive.n_records for archive in archives) == len(PAGES)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    assert len(parse_records(decompressed)) == len(PAGES)

    records = read_warc(spark, str(output_dir)).sort("path", "offset").collect()
    small_splits_df = read_warc(spark, str(output_dir), split_bytes=30_011)
    assert small_splits_df.sort("path", "offset").collect() == records
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    restored_counts = Counter()
    for row in records:
        original = responses[row.refers_to_record or row.record_id]
        restored_counts[row.page_id, original.payload.decode()] += 1
        assert row.payload_bytes == len(original.payload)
        assert row.payload_digest == base32_sha1(original.payload)
    assert restored_counts == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {9: 3, None: 3, 2: -1} | {n: n - 150 for n in range(250, 400)}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, pages, tmp_path):
    write_warc(pages.filter("page_id < 100"), str(tmp_path), min_revisit_bytes=4)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert [row.page_id for row in revisits_df.collect()] == [9]


def test_write_rejects_non_empty_directory(pages, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10_000])
def test_magic_bytes_and_archives_inside_payloads_are_not_records(
    tmp_path, split_bytes
):
    nested = make_gzip_member(b"inner one") + make_gzip_member(b"inner two")
    blocks = [
        b"first",
        nested,
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"not WARC"),
        b"",
        nested,
    ]
    path = tmp_path / "nested.warc.gz"
    path.write_bytes(b"".join(make_gzip_member(block, level=0) for block in blocks))
    assert [row["payload"] for row in read_in_splits(path, split_bytes)] == blocks


@pytest.mark.parametrize("split_bytes", [997, 40_000, 10**6])
def test_corruption_is_reported_once_without_losing_valid_records(
    tmp_path, split_bytes
):
    blocks = [random.Random(seed).randbytes(2000) for seed in range(120)]
    members = [make_gzip_member(block) for block in blocks]
    members[50] = members[50][:500] + b"flipped" + members[50][507:]
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(b"junk" + b"".join(members)[:-9])
    rows = read_in_splits(path, split_bytes)
    assert [row.get("payload") for row in rows] == [
        None,
        *blocks[:50],
        None,
        *blocks[51:-1],
        None,
    ]
    assert sum(row["length"] for row in rows) == path.stat().st_size


def chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 7] for offset in range(0, len(body), 7)]
    return b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


CHUNKED = {"transfer-encoding": "Chunked"}
GZIPPED = {"content-encoding": "gzip"}
BODY_DECODING_CASES = [
    (None, {}, ""),
    (b"caf\xc3\xa9 \xff", {}, "café \ufffd"),
    (chunked(b"1\r\nfirst\r\nsecond"), CHUNKED, "1\r\nfirst\r\nsecond"),
    (b"<p>already joined", CHUNKED, "<p>already joined"),
    (b"ffffffffffffffff\r\ncut off", CHUNKED, "cut off"),
    (chunked(gzip.compress("café".encode())), CHUNKED | GZIPPED, "café"),
    (zlib.compress(b"bare", wbits=-15), {"content-encoding": "deflate"}, "bare"),
    (b"\xff damaged", GZIPPED, None),
    (gzip.compress(b" " * 101), GZIPPED, None),
    (b"unknown", {"content-encoding": "br"}, None),
    (b"caf\xe9 \x80", {"content-type": "text/html; Charset=ISO-8859-1"}, "café €"),
    (
        b"<meta charset=cp1251>\xe4",
        {"content-type": "x; charset=hex"},
        "<meta charset=cp1251>д",
    ),
    ("café".encode("utf-16"), {"content-type": "text/html; charset=ascii"}, "café"),
]


@pytest.mark.parametrize(
    "payload, headers, expected",
    BODY_DECODING_CASES,
    ids=range(len(BODY_DECODING_CASES)),
)
def test_decode_page_handles_http_encodings_and_charsets(
    monkeypatch, payload, headers, expected
):
    monkeypatch.setattr(warc_pages, "MAX_INFLATED_BYTES", 100)
    assert decode_page(payload, headers) == expected


def test_restore_pages_resolves_revisits_with_capped_task_size(
    spark, pages, tmp_path, monkeypatch
):
    n_bytes = sum(
        archive.n_bytes for archive in write_warc(pages, str(tmp_path)).collect()
    )
    monkeypatch.setattr(warc_reader, "_TASK_BYTES", n_bytes // 20)
    records_df = add_conflicting_columns(read_warc(spark, str(tmp_path)), "html")
    assert records_df.rdd.getNumPartitions() >= 20
    restored = (
        restore_pages(records_df).select("page_id", "http_status", "html").collect()
    )
    assert Counter(map(tuple, restored)) == Counter(
        (n, 200, html or "") for n, _, html in PAGES
    )
    assert restore_pages(records_df.filter("page_id = 9")).select("html").collect() == [
        (None,)
    ]
    assert restore_pages(records_df.limit(0)).isEmpty()
