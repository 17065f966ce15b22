"""Gradient boosting with squared error loss for many millions of rows.

Spark caches the rows as blocks of bin indices and aggregates their residuals into histograms once
per tree level. Only the histograms reach the driver. Given the same bins, the trees match MLlib's,
but MLlib caches and traverses several objects per row, whereas a block uses about 20 bytes per row.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from retailcast.settings import Boosting

# Maximum number of combinations in a group of features or trees encoded and processed together.
_MAX_JOINT_CODES = 2**16
# Refresh the cached residuals after this many trees. In between, each pass subtracts the pending
# trees' predictions.
_TREES_PER_REFRESH = 6
# Flush a block once it reaches this many rows, to bound the memory of the task that aggregates it.
BLOCK_ROWS = 200_000


class Split(NamedTuple):
    """Moves the rows of ``leaf`` whose ``feature`` exceeds ``threshold`` to a new leaf."""

    leaf: int
    feature: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """A tree's splits and leaf values. All rows start in leaf 0; the n-th split creates leaf n."""

    splits: list[Split]
    values: list[float]


def _assign_leaves(
    splits: Sequence[Split], n_rows: int, exceeds: Callable
) -> np.ndarray:
    """Return each row's leaf index, using the row mask from ``exceeds(feature, threshold)``."""
    leaves = np.zeros(n_rows, np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold, _) in enumerate(splits, start=1):
        right_mask = (leaves == leaf) & exceeds(feature, threshold)
        leaves += right_mask.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def _select_training_columns(df: DataFrame) -> DataFrame:
    numeric_cols = (F.col(name).cast("double") for name in ("label", "weight"))
    return df.select("features", *numeric_cols)


def _to_feature_major(features: pa.Array) -> np.ndarray:
    return (
        features.flatten()
        .to_numpy()
        .reshape(len(features), -1)
        .T.astype(float, order="C")
    )


def _predict_per_tree(
    trees: Sequence[Tree], features: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the predictions."""
    columns = _to_feature_major(features)
    for splits, values in trees:
        yield np.take(
            values,
            _assign_leaves(splits, len(features), lambda k, edge: columns[k] > edge),
        )


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Additive tree ensemble with the methods of MLlib's GBT model, for array ``features``."""

    trees = Param(Params._dummy(), "trees", "the splits and leaf values of each tree")
    n_features = Param(Params._dummy(), "n_features", "the length of a feature vector")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(sum(_predict_per_tree(trees, features)))

        # Prevent Spark from inlining the UDF call into every feature derived from the prediction.
        predict_udf = predict.asNondeterministic()
        return dataset.withColumn("prediction", predict_udf("features"))

    def evaluateEachIteration(self, dataset: DataFrame, loss: str) -> list[float]:
        """Return the weighted mean ``absolute`` or ``squared`` error after each tree."""
        trees = self.getOrDefault(self.trees)
        loss_fn = {"absolute": np.abs, "squared": np.square}[loss]

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                residuals = batch["label"].to_numpy()
                weights = batch["weight"].to_numpy()
                total_weight, records = weights.sum(), []
                for tree_index, update in enumerate(
                    _predict_per_tree(trees, batch["features"])
                ):
                    residuals = residuals - update
                    error = (loss_fn(residuals) * weights).sum()
                    records.append(
                        {"tree": tree_index, "error": error, "weight": total_weight}
                    )
                yield pa.RecordBatch.from_pylist(records)

        eval_df = _select_training_columns(dataset)
        batch_errors_df = eval_df.mapInArrow(
            sum_errors, "tree long, error double, weight double"
        )
        mean_errors_df = batch_errors_df.groupBy("tree").agg(
            F.sum("error") / F.sum("weight")
        )
        return [mean for _, mean in sorted(mean_errors_df.collect())]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total split gain (reduction in squared error)."""
        gains = np.zeros(self.getOrDefault(self.n_features))
        for splits, _ in self.getOrDefault(self.trees):
            for _, feature, _, gain in splits:
                gains[feature] += gain
        return DenseVector(gains / (gains.sum() or 1.0))


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between distinct values that form bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) < max_bins:
        return edges
    cum_weights = np.bincount(inverse, weights).cumsum()
    ranks = np.arange(1, max_bins)
    midpoints = (cum_weights[:-1] + cum_weights[1:]) / 2
    nearest = midpoints.searchsorted(ranks * cum_weights[-1] / max_bins, "right")
    # When several quantiles fall on one frequent value, shift the duplicates to subsequent values.
    edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return edges[edge_indices[edge_indices < len(edges)]]


def _mixed_radix_encode(
    digits: Sequence[np.ndarray], radices: Sequence[int]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group the ``digits`` arrays and yield each group's indices and per-row mixed-radix codes.

    Each digit must be less than its radix. Small inputs get smaller groups, since a table of all
    codes would cost more than it saves.
    """
    groups = []
    for index, digit in enumerate(digits):
        limit = min(_MAX_JOINT_CODES, len(digit)) // radices[index]
        candidates = (
            group for group in groups if math.prod(radices[k] for k in group) <= limit
        )
        if (group := next(candidates, None)) is None:
            groups.append(group := [])
        group.append(index)
    for group in groups:
        code = digits[group[0]].astype(
            np.min_scalar_type(max(_MAX_JOINT_CODES - 1, *radices))
        )
        for index in group[1:]:
            code *= radices[index]
            code += digits[index]
        yield group, code.astype(np.intp)


# (feature-major bin indices, residuals, weights) for a block of rows. A custom class would be
# pickled by value with every block and rebuilt on every pass.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]
_PACKED_FIELDS = ("bins", "labels", "weights")


class _Bins:
    """Per-feature bin boundaries (``edges``) and number of bins (``sizes``)."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.sizes = [len(feature_edges) + 1 for feature_edges in edges]
        self.dtype = np.min_scalar_type(max(self.sizes) - 1)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin each batch's features and serialize its bins, labels and weights into one row."""
        for batch in filter(len, batches):
            bins = [
                *map(np.searchsorted, self.edges, _to_feature_major(batch["features"]))
            ]
            fields = np.array(bins, self.dtype), batch["label"], batch["weight"]
            yield pa.record_batch(
                [[np.asarray(f).tobytes()] for f in fields], list(_PACKED_FIELDS)
            )

    def _joined(self, packed_rows: Sequence[Row]) -> _Block:
        chunks, *numeric_fields = zip(*packed_rows)
        bins = [
            np.frombuffer(chunk, self.dtype).reshape(len(self.sizes), -1)
            for chunk in chunks
        ]
        labels, weights = (np.frombuffer(b"".join(field)) for field in numeric_fields)
        int_weights = weights.astype(np.min_scalar_type(int(weights.max())))
        return (
            np.hstack(bins),
            labels,
            int_weights if (int_weights == weights).all() else weights,
        )

    def gather(self, packed_rows: Iterator[Row]) -> Iterator[_Block]:
        """Concatenate a partition's ``pack`` output into blocks of about ``BLOCK_ROWS`` rows."""
        buffer, n_rows = [], 0
        for row in packed_rows:
            buffer.append(row)
            n_rows += np.frombuffer(row.labels).size
            if n_rows >= BLOCK_ROWS:
                yield self._joined(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield self._joined(buffer)

    def leaves(self, splits: Sequence[Split], bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in a block after applying ``splits``."""

        def exceeds(feature: int, threshold: float) -> np.ndarray:
            return bins[feature] > int(self.edges[feature].searchsorted(threshold))

        return _assign_leaves(splits, bins.shape[1], exceeds)

    def after(self, trees: Sequence[Tree], block: _Block) -> _Block:
        """Return the block with the predictions of ``trees`` subtracted from its residuals."""
        bins, residuals, weights = block
        leaves = [self.leaves(tree.splits, bins) for tree in trees]
        for group, code in _mixed_radix_encode(
            leaves, [len(tree.values) for tree in trees]
        ):
            updates = np.ravel(reduce(np.add.outer, (trees[k].values for k in group)))[
                code
            ]
            residuals = np.subtract(residuals, updates, out=updates)
        return bins, residuals, weights

    def totals(self, bins: np.ndarray, row_stats: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each array in ``row_stats`` by feature and bin."""
        histograms = np.zeros((len(row_stats), len(self.sizes), max(self.sizes)))
        for group, code in _mixed_radix_encode(bins, self.sizes):
            for histogram, stat in zip(histograms, row_stats):
                joint = np.bincount(code, stat, math.prod(self.sizes[k] for k in group))
                for feature in group:
                    joint = joint.reshape(self.sizes[feature], -1)
                    histogram[feature, : len(joint)] = joint.sum(axis=1)
                    joint = joint.sum(axis=0)
        return histograms


def _compute_histograms(
    blocks: RDD,
    bins: _Bins,
    unit: float,
    pending: Sequence[Tree],
    splits: Sequence[Split] = (),
    wanted: Sequence[int] = (0,),
    with_weights: bool = True,
) -> np.ndarray:
    """Compute histograms by feature and bin for each leaf in ``wanted``.

    Each leaf gets weighted residuals in integer multiples of ``unit``, then optionally weights.
    """

    def aggregate_rows(block: _Block) -> np.ndarray:
        binned, residuals, weights = bins.after(pending, block)
        scaled = residuals * weights
        np.rint(np.multiply(scaled, 1 / unit, out=scaled), out=scaled)
        return bins.totals(
            binned, [scaled, weights.astype(float)] if with_weights else [scaled]
        )

    def aggregate_by_leaf(block: _Block) -> np.ndarray:
        if not splits:
            return aggregate_rows(block)[None]
        leaves = bins.leaves(splits, block[0])
        leaf_rows = (np.flatnonzero(leaves == leaf) for leaf in wanted)
        subsets = (
            tuple(field.take(idx, -1, mode="clip") for field in block)
            for idx in leaf_rows
        )
        return np.array([aggregate_rows(subset) for subset in subsets])

    return blocks.map(aggregate_by_leaf).reduce(add)


def _find_best_split(histogram: np.ndarray) -> tuple[float, int, int, np.ndarray]:
    """Return the best split's gain, feature, last left-child bin and right-child totals."""
    left = histogram.cumsum(axis=2)
    right = left[..., -1:] - left
    with np.errstate(all="ignore"):
        mean_diff = left[0] / left[1] - right[0] / right[1]
        gains = mean_diff**2 * left[1] * right[1] / (left[1] + right[1])
    gains[(left[1] <= 0) | (right[1] <= 0)] = 0
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    return (
        float(gains[feature, last_bin]),
        feature,
        last_bin,
        right[:, feature, last_bin],
    )


def _grow_tree(
    root: np.ndarray, histogram_fn: Callable, bins: _Bins, max_depth: int
) -> tuple[list[Split], np.ndarray]:
    """Grow a tree and return its splits and leaf means, using one pass per level below the root.

    Only the child with less weight is aggregated; its sibling is derived by histogram subtraction.
    """
    splits = []
    totals = [root[:, 0].sum(axis=1)]
    frontier = {0: root}
    for depth in range(1, max_depth + 1):
        split_nodes = []
        for leaf, histogram in frontier.items():
            gain, feature, last_bin, right_totals = _find_best_split(histogram)
            if gain > 0:
                splits.append(
                    Split(leaf, feature, float(bins.edges[feature][last_bin]), gain)
                )
                totals[leaf] = totals[leaf] - right_totals
                totals.append(right_totals)
                children = sorted(
                    (leaf, len(splits)), key=lambda child: totals[child][1]
                )
                split_nodes.append((*children, histogram))
        if depth == max_depth or not split_nodes:
            break
        histograms = histogram_fn(splits, [smaller for smaller, *_ in split_nodes])
        frontier = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            split_nodes, histograms
        ):
            frontier |= {smaller: histogram, larger: parent_histogram - histogram}
    return splits, np.divide(*np.transpose(totals))


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized so Spark does not decompress and copy their bytes each pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


class BlockBoosting(Estimator):
    """Fits ``BoostedTrees`` on all rows. Expects finite ``features`` and ``label``, and ``weight``.

    Each task holds one block at a time. As in MLlib, bin edges are the quantiles of a seeded sample
    of about ``max_bins ** 2`` rows, and the learning rate is not applied to the first tree.
    Only the sample depends on partitioning and row order, which ``arrange`` can make deterministic.
    """

    def __init__(
        self,
        settings: Boosting = Boosting(),
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__()
        self.settings, self.arrange = settings, arrange

    def _bins(self, df: DataFrame, n_rows: int) -> _Bins:
        max_bins = self.settings.max_bins
        fraction = min(1.0, max(max_bins**2, 10_000) / n_rows)
        sample = _select_training_columns(
            self.arrange(df).sample(fraction, self.settings.seed)
        ).toArrow()
        columns = _to_feature_major(sample["features"].combine_chunks())
        weights = sample["weight"]
        return _Bins(
            [
                _quantile_edges(values, weights.to_numpy(), max_bins)
                for values in columns
            ]
        )

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        settings = self.settings
        n_cores = dataset.sparkSession.sparkContext.defaultParallelism
        bound_expr = F.sqrt(
            F.sum("weight") * F.sum(F.col("weight") * F.col("label") ** 2)
        )
        n_rows, bound = dataset.agg(F.count("*"), bound_expr).first()
        # No tree increases the squared error, so no residual sum exceeds the bound. Quantizing to
        # multiples of this unit makes the sums exact, regardless of how blocks are partitioned.
        unit = 2.0 ** (math.frexp(bound)[1] - 52)
        bins = self._bins(dataset, n_rows)
        schema = ", ".join(f"{name} binary" for name in _PACKED_FIELDS)
        # Repartition evenly across cores to avoid skew: every pass waits for its slowest task.
        packed_df = (
            _select_training_columns(dataset)
            .mapInArrow(bins.pack, schema)
            .repartition(n_cores)
        )

        cached_rdds = [_cache_blocks(packed_df.rdd.mapPartitions(bins.gather))]
        try:
            trees, pending, (root,) = (
                [],
                [],
                _compute_histograms(cached_rdds[0], bins, unit, []),
            )
            for _ in range(settings.n_rounds):
                if len(pending) == _TREES_PER_REFRESH:
                    refreshed_rdd, pending = (
                        cached_rdds[0].map(partial(bins.after, pending)),
                        [],
                    )
                    cached_rdds.append(_cache_blocks(refreshed_rdd))
                histogram_fn = partial(
                    _compute_histograms, cached_rdds[-1], bins, unit, pending
                )
                if trees:
                    root[0] = histogram_fn(with_weights=False)[0, 0]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                splits, leaf_means = _grow_tree(
                    root, histogram_fn, bins, settings.max_depth
                )
                learning_rate = settings.learning_rate if trees else 1.0
                trees.append(Tree(splits, (learning_rate * unit * leaf_means).tolist()))
                pending.append(trees[-1])
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
        model = BoostedTrees()
        model.set(model.trees, trees)
        model.set(model.n_features, len(bins.edges))
        return model
