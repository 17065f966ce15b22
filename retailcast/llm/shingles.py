"""Word shingling and Jaccard similarity for comparing texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailcast.llm.batches import offsets, iter_slices, split_words
from retailcast.llm.perfect_hash import mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(batch: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    for texts in iter_slices(batch):
        words = split_words(texts)
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that shingles do not cross text boundaries.
        pad_positions = np.repeat(np.cumsum(words.per_text), width)
        padded = np.insert(hashes[words.positions], pad_positions, 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles *= _HASH_MULTIPLIER
            shingles += padded[offset : offset + len(shingles)]
        shingles = mix64(shingles)
        for start, n_words in zip(offsets(words.per_text + width), words.per_text):
            sorted_shingles = np.sort(
                shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
            )
            is_first = np.ones(len(sorted_shingles), bool)
            is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
            yield sorted_shingles[is_first]


def shingle_hashes(text: Column, width: int) -> Column:
    """Return the distinct shingle hashes of a text as an array of longs."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = [hashes.view(np.int64) for hashes in shingle_sets(texts, width)]
        return pa.array(sets, pa.list_(pa.int64()))

    return F.arrow_udf(hash_shingles, "array<long>")(text)


def are_similar(left: Column, right: Column, width: int, min_percent: int) -> Column:
    """Check whether two texts' shingles have exact Jaccard similarity >= ``min_percent``."""

    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for left_set, right_set in zip(
            shingle_sets(left_texts, width), shingle_sets(right_texts, width)
        ):
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            union_size = len(left_set) + len(right_set) - overlap
            results.append(overlap > 0 and 100 * overlap >= min_percent * union_size)
        return pa.array(results, pa.bool_())

    return F.arrow_udf(compare, "boolean")(left, right)
