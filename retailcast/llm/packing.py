"""Pack document pieces into as few training sequences as possible, without splitting them further.

Packing is hierarchical. Groups of bounded size are packed in parallel using best-fit decreasing.
Nearly full bins are final; the others become the items of the next level, where several groups
are merged and packed again, up to the root of the tree.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.frames import (
    stash_input_columns,
    materialize,
    restore_input_columns,
)
from retailcast.operators.ranking import with_global_rank


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    bins, offsets = [], []
    for position, length in enumerate(lengths):
        bin_id, free_size = position, capacity
        if (best_fit_index := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bins, offsets


def _pack_level(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``group`` and return each item's ``bin``, ``offset`` and bin ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "row": group["row"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "fill": np.bincount(bins, lengths).astype(np.int64)[bins],
            }
        )

    schema = "group long, item long, row long, bin long, offset long, fill long"
    return materialize(
        items.groupBy("group").applyInArrow(pack_group, schema), "packing-level"
    )


def _pack_recursively(
    items: DataFrame,
    n_groups: int,
    capacity: int,
    fill_threshold: int,
    group_size: int,
    fan_in: int,
) -> DataFrame:
    """Pack this level and all higher levels, returning each item's final ``bin`` and ``offset``."""
    level = _pack_level(items, capacity)
    if n_groups == 1:
        return level
    underfull_bins = level.filter(
        (F.col("item") == F.col("bin")) & (F.col("fill") < fill_threshold)
    )
    max_underfull = (
        underfull_bins.groupBy("group").count().agg(F.max("count")).first()[0]
    )
    merge_factor = min(fan_in, group_size // max_underfull) if max_underfull else 0
    # Best fit leaves at most one bin per group half full or less, so a group that is still too
    # large to merge consists of bins too full to share a sequence.
    if merge_factor < 2:
        return level
    parent_group = F.floor(F.col("group") / merge_factor).alias("group")
    parent_items = underfull_bins.select(
        parent_group, "item", "row", F.col("fill").alias("length")
    )
    parent_level = _pack_recursively(
        parent_items,
        math.ceil(n_groups / merge_factor),
        capacity,
        fill_threshold,
        group_size,
        fan_in,
    )
    bin_mapping = parent_level.select("item", "bin", "offset").toDF(
        "bin", "final_bin", "shift"
    )
    return level.join(bin_mapping, "bin", "left").select(
        "item",
        "row",
        F.coalesce("final_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    min_fill_ratio: float = 0.98,
    group_size: int = 8192,
    fan_in: int = 8,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that sequences are contiguous and fit ``max_tokens``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. A task packs at most ``group_size``
    items at a time, a bin is final once it reaches ``min_fill_ratio``, and up to ``fan_in`` groups
    merge at each level. Only lengths pass through the levels; other columns are shuffled once.

    Pieces are sorted by ``length``, ``doc_id`` and ``piece`` and assigned to groups round-robin, so
    every group gets the same length distribution regardless of input partitioning. Duplicate rows
    and rows with a null id are packed too. Rows whose length is null, below 1 or above
    ``max_tokens`` get a null ``sequence_id`` and ``offset``.
    """
    if fan_in < 2:
        raise ValueError("At least two groups must merge at each level")
    work_df = materialize(
        stash_input_columns(
            pieces,
            row=F.monotonically_increasing_id(),
            doc_id=F.col("doc_id"),
            piece=F.col("piece"),
            length=F.col("length").cast("long"),
        ),
        "pieces",
    )
    sort_cols = ("length", "doc_id", "piece", "row")
    valid_pieces = work_df.select(*sort_cols).filter(
        F.col("length").between(1, max_tokens)
    )
    n_groups = max(1, math.ceil(valid_pieces.count() / group_size))
    items = with_global_rank(
        valid_pieces, [F.col(name) for name in sort_cols], "item"
    ).select((F.col("item") % n_groups).alias("group"), "item", "row", "length")
    fill_threshold = math.ceil(min_fill_ratio * max_tokens)
    assignments = _pack_recursively(
        items, n_groups, max_tokens, fill_threshold, group_size, fan_in
    )
    return restore_input_columns(
        work_df.join(assignments, "row", "left"),
        pieces,
        sequence_id=F.col("bin"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``.

    Returns ``n_tokens``, the concatenated ``token_ids``, and the pieces' ``doc_ids`` and
    ``offsets``, which a trainer can use to mask cross-document attention.
    """
    parts = F.col("parts")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "token_ids"))
            ).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                parts, F.lit(b""), lambda acc, part: F.concat(acc, part.token_ids)
            ).alias("token_ids"),
            parts.doc_id.alias("doc_ids"),
            parts.offset.alias("offsets"),
        )
    )
