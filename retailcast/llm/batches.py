"""Vectorised helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. ``positions`` indexes into ``distinct``."""

    per_text: np.ndarray
    positions: np.ndarray
    distinct: pa.Array


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    Spark's default suits narrow rows. Batches of whole documents reach that limit and are then
    held as several copies outside the executor heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 3 // 4)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, a few megabytes each, replacing nulls with empty strings.

    Intermediate arrays are many times larger than the text, so slicing bounds task memory usage.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop].fill_null("")


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(segment_ids, weights=values, minlength=len(lengths)).astype(
        np.float64
    )
