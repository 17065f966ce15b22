"""Deduplicate frequent lines across documents using a compact index, keeping each in one document.

The index is sharded. In each shard, a minimal perfect hash maps the distinct line hashes to slots
in arrays of fingerprints, document counts and owner ids. Documents probe these arrays, which avoids
joining their lines to a table of lines.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.batches import configure_arrow_batch_size, iter_slices
from retailcast.llm.frames import (
    null_safe_join,
    stash_input_columns,
    materialize,
    restore_input_columns,
)
from retailcast.llm.perfect_hash import PerfectHash
from retailcast.runtime import broadcast_if_small

MAX_BROADCAST_BYTES = 64 << 20
_MIN_SHARDS = 8
_PROBES_PER_GROUP = 1 << 20
# NumPy dtype of each shard array. The arrays are stored as raw bytes.
_SHARD_ARRAYS = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "owners": "<i8",
}
_RESULT_SCHEMA = "struct<n_lines: long, n_dropped: long, kept_text: string>"


@dataclass(frozen=True)
class LineIndex:
    """Index of distinct lines of at least ``min_chars`` code points found in multiple documents.

    ``shards`` has one row of arrays per shard. A fingerprint mismatch means that the line occurs in
    at most one document, so these lines (the vast majority) need no storage.
    """

    shards: DataFrame
    n_shards: int
    min_chars: int

    def n_bytes(self) -> int:
        """Return the total size of the shard arrays in bytes."""
        size = sum(F.octet_length(name) for name in _SHARD_ARRAYS)
        return self.shards.agg(F.sum(size)).first()[0] or 0


def _split(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]


def _hash_lines(texts: list[list[bytes]], min_chars: int) -> dict[str, np.ndarray]:
    """Return the position and two 64-bit hashes of each normalized line meeting ``min_chars``."""
    rows, line_nos, digests = [], [], []
    for row, lines in enumerate(texts):
        for line_no, line in enumerate(lines):
            key = line.strip().lower()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                rows.append(row)
                line_nos.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
    hashes = np.frombuffer(b"".join(digests), "<i8")
    return {
        "row": np.array(rows, np.int64),
        "line_no": np.array(line_nos, np.int32),
        "line": hashes[0::2].copy(),
        "fingerprint": hashes[1::2].copy(),
    }


def _explode_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode ``text`` into one row per hashed line. All other columns must be longs."""
    keys = [name for name in docs.columns if name != "text"]

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"]):
                hashed = _hash_lines(_split(texts), min_chars)
                rows = offset + hashed.pop("row")
                yield pa.record_batch(
                    {key: batch[key].take(rows) for key in keys} | hashed
                )
                offset += len(texts)

    schema = (
        "".join(f"{key} long, " for key in keys)
        + "line_no int, line long, fingerprint long"
    )
    return docs.mapInArrow(explode_partition, schema)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = lines["line"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    lines_by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    arrays = perfect_hash._asdict() | {
        "fingerprints": lines_by_slot["fingerprint"].to_numpy(),
        "counts": np.minimum(
            lines_by_slot["n_documents"].to_numpy(), np.iinfo(np.uint32).max
        ),
        "owners": lines_by_slot["owner"].to_numpy(),
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAYS.items()
    }
    return pa.table({"shard": lines["shard"][:1]} | packed)


def build_line_index(
    docs: DataFrame, min_chars: int = 20, lines_per_shard: int = 1 << 18
) -> LineIndex:
    """Index repeated lines in ``text`` with their distinct document count and maximum ``doc_id``.

    Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters.
    Duplicate rows count once, and rows with a null ``doc_id`` are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    repeated_lines = materialize(
        _explode_line_hashes(valid_docs, min_chars)
        .groupBy("line", "fingerprint")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("owner"),
        )
        .filter(F.col("n_documents") > 1),
        "repeated-lines",
    )
    n_shards = max(_MIN_SHARDS, math.ceil(repeated_lines.count() / lines_per_shard))
    schema = "shard long" + "".join(f", {name} binary" for name in _SHARD_ARRAYS)
    shards = (
        repeated_lines.withColumn("shard", F.pmod("fingerprint", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    return LineIndex(materialize(shards, "line-index"), n_shards, min_chars)


def _probe_shard(
    shard: dict[str, bytes], probes: pa.Table, min_documents: int
) -> np.ndarray:
    """Return a mask of probed lines that meet ``min_documents`` and that another document owns."""
    arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_ARRAYS.items()
    }
    perfect_hash = PerfectHash(arrays["level_sizes"], arrays["bits"])
    slots = perfect_hash.slots(probes["line"].to_numpy().view(np.uint64))
    doc_ids = probes["doc_id"]
    is_owner = doc_ids.is_valid().to_numpy() & (
        arrays["owners"][slots] == doc_ids.fill_null(0).to_numpy()
    )
    return (
        (slots >= 0)
        & (arrays["fingerprints"][slots] == probes["fingerprint"].to_numpy())
        & (arrays["counts"][slots] >= min_documents)
        & ~is_owner
    )


def _drop_lines(texts: list[list[bytes]], lines_to_drop: list[set[int]]) -> pa.Array:
    deduped_texts = [
        b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in drop_line_nos
        )
        for lines, drop_line_nos in zip(texts, lines_to_drop)
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, texts), pa.int64()),
            pa.array(map(len, lines_to_drop), pa.int64()),
            pa.array(deduped_texts, pa.binary()).view(pa.string()),
        ],
        ["n_lines", "n_dropped", "kept_text"],
    )


def _probe_with_broadcast(
    work: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Broadcast the index and probe it locally to avoid shuffling the documents."""
    shards_by_id = {row.shard: row.asDict() for row in index.shards.collect()}
    broadcast_shards = work.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards
    min_chars = index.min_chars

    def deduplicate_slice(texts: list[list[bytes]], doc_ids: pa.Array) -> pa.Array:
        hashed = _hash_lines(texts, min_chars)
        probes = pa.table(hashed | {"doc_id": doc_ids.take(hashed["row"])})
        shard_ids = hashed["fingerprint"] % n_shards
        lines_to_drop = [set() for _ in texts]
        for shard_id, shard in broadcast_shards.value.items():
            probe_indices = np.flatnonzero(shard_ids == shard_id)
            hits = probe_indices[
                _probe_shard(shard, probes.take(probe_indices), min_documents)
            ]
            for row, line_no in zip(
                hashed["row"][hits], hashed["line_no"][hits].tolist()
            ):
                lines_to_drop[row].add(line_no)
        return _drop_lines(texts, lines_to_drop)

    return work.withColumn(
        "result", _make_sliced_udf(deduplicate_slice)("text", "doc_id")
    )


def _probe_with_shuffle(
    work: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to their shards and join back only the line numbers to drop.

    To handle skew from very common lines, probes are salted and hot shards are replicated once per
    salt value (``lane``).
    """
    work = work.withColumn("version", F.xxhash64("text"))
    probes = materialize(
        _explode_line_hashes(
            work.select("doc_id", "version", "text"), index.min_chars
        ).withColumns(
            {
                "shard": F.pmod("fingerprint", F.lit(index.n_shards)),
                "serial": F.monotonically_increasing_id(),
            }
        ),
        "line-probes",
    )
    salt_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / _PROBES_PER_GROUP).alias("n_lanes")
    )
    salt_counts = broadcast_if_small(salt_counts, index.n_shards)
    salted_probes = probes.join(salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("serial"), "n_lanes")
    )
    replicated_shards = index.shards.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )

    def find_duplicates(group_probes: pa.Table, shard: pa.Table) -> pa.Table:
        positions = group_probes.select(["doc_id", "version", "line_no"])
        if not (len(group_probes) and len(shard)):
            return positions[:0]
        return positions.filter(
            _probe_shard(shard.to_pylist()[0], group_probes, min_documents)
        )

    lines_to_drop = (
        salted_probes.drop("serial", "n_lanes")
        .groupBy("shard", "lane")
        .cogroup(replicated_shards.drop("n_lanes").groupBy("shard", "lane"))
        .applyInArrow(find_duplicates, "doc_id long, version long, line_no int")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    drop_udf = _make_sliced_udf(
        lambda texts, line_nos: _drop_lines(
            texts, [{*(n or ())} for n in line_nos.tolist()]
        )
    )
    joined = null_safe_join(work, lines_to_drop, ["doc_id", "version"])
    return joined.withColumn("result", drop_udf("text", "dropped"))


def _make_sliced_udf(
    slice_fn: Callable[[list[list[bytes]], pa.Array], pa.Array],
) -> Callable:
    """Build an Arrow UDF calling ``slice_fn`` per slice on line-split texts and a second column."""

    def process_batch(batch: pa.Array, extra_col: pa.Array) -> pa.Array:
        results, offset = [], 0
        for texts in iter_slices(batch):
            results.append(slice_fn(_split(texts), extra_col.slice(offset, len(texts))))
            offset += len(texts)
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, _RESULT_SCHEMA)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but their owner.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``. An index of up to
    ``max_broadcast_bytes`` is broadcast, and a larger one is probed with a shuffle. Both strategies
    give the same result.

    Null or empty text counts as one empty line, and texts are never truncated. A line's owner is
    the largest ``doc_id`` containing it. The owner keeps every occurrence, in all rows with that
    id. Rows with a null ``doc_id`` never own a line.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is one in at least two documents")
    work = stash_input_columns(
        docs, doc_id=F.col("doc_id").cast("long"), text=F.col("text")
    )
    probe_fn = (
        _probe_with_broadcast
        if index.n_bytes() <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    result = F.col("result")
    return restore_input_columns(
        probe_fn(work, index, min_documents),
        docs,
        n_lines=result.n_lines,
        n_dropped=result.n_dropped,
        kept_text=result.kept_text,
    )
