"""Distributed training of one tree ensemble, pooled across series or fitted to the chain alone."""

import dataclasses
import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import get_args

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import FEATURES, HISTORY_FEATURES, STORE_KEYS, SALES, Keys
from retailcast.functions.missing import all_finite, all_not_null
from retailcast.operators.block_boosting import BlockBoosting, BoostedTrees
from retailcast.operators.features import IS_FINITE, filter_finite_rows
from retailcast.runtime import (
    broadcast_if_small,
    checkpoint,
    map_in_parallel,
    materialize,
)
from retailcast.settings import Boosting, Forest
from retailcast.sources import files

# MLlib samples split points and bootstraps per partition, so the partition count affects the model.
PARTITIONS_SETTING = "spark.retailcast.trainingPartitions"
MIN_PARTITIONS = 4
# Boosting caches its input, and a task reads up to 400 bytes per row at every level of every tree.
ROWS_PER_PARTITION = 250_000
# Above this row count, the speedup from block aggregation far outweighs Python task startup cost.
BLOCK_BOOSTING_ROWS = 1_000_000
TOP_FEATURES = 15
SCALE = "series_scale"

_LEVEL_FEATURE = "roll_mean_28"
# Memory budget for the histograms that a task builds in one pass over its rows.
_HISTOGRAM_MB = 32
# MLlib adds the partition index to the seed, so subforests need widely spaced seeds.
_SEED_STRIDE = 1_000_003
_LARGE_FIT_LOCK = threading.Lock()

Ensemble = (
    GBTRegressionModel | BoostedTrees | RandomForestRegressionModel | PipelineModel
)
_ENSEMBLE_TYPES = {model_cls.__name__: model_cls for model_cls in get_args(Ensemble)}


def _clamp_scale(level: Column) -> Column:
    """Clamp ``abs(level)`` to at least 1. The float cast masks rounding due to summation order."""
    return F.greatest(F.abs(level), F.lit(1.0)).cast("float")


@dataclass(frozen=True)
class ModelInputs:
    """A model's features, target and per-series scaling.

    With ``scaled_by``, each series' target and ``relative`` features are divided by its mean
    absolute training target, so that small and large series can share tree splits. A series not
    seen in training is scaled by its mean over the previous four weeks instead.
    """

    features: Sequence[str] = FEATURES
    target: str = SALES
    scaled_by: Keys = STORE_KEYS
    relative: Sequence[str] = HISTORY_FEATURES
    non_negative: bool = False

    def scales(self, train: DataFrame) -> DataFrame | None:
        """Return one ``SCALE`` per series in ``train``, or None if scaling is disabled."""
        if not self.scaled_by:
            return None
        mean_abs_target = F.avg(F.when(all_finite([self.target]), F.abs(self.target)))
        scales = checkpoint(
            train.groupBy(*self.scaled_by).agg(
                _clamp_scale(mean_abs_target).alias(SCALE)
            )
        )
        return broadcast_if_small(scales, scales.count())

    def with_scale(self, rows: DataFrame, scales: DataFrame | None) -> DataFrame:
        """Add the ``SCALE`` column if it is not already present. It is null for unseen series."""
        if scales is None or SCALE in rows.columns:
            return rows
        return rows.join(scales, list(self.scaled_by), "left").select(
            *rows.columns, SCALE
        )

    @property
    def divisor(self) -> Column:
        """The divisor that scales the target, for rows returned by ``with_scale``."""
        return (
            F.coalesce(SCALE, _clamp_scale(F.col(_LEVEL_FEATURE)))
            if self.scaled_by
            else F.lit(1.0)
        )

    def values(self) -> list[Column]:
        """Return the scaled features for rows from ``with_scale``, with nulls replaced by 0."""
        divisor = self.divisor
        values = (
            F.col(n) / divisor if n in self.relative else F.col(n)
            for n in self.features
        )
        return [F.zeroifnull(value).cast("float") for value in values]

    def vector(self) -> Column:
        """Return the scaled features as an MLlib vector."""
        return array_to_vector(F.array(*self.values()))

    def label(self) -> Column:
        """Return the scaled target for rows from ``with_scale``."""
        return (F.col(self.target) / self.divisor).cast("float")

    def is_finite(self) -> Column:
        """Flag rows whose features and target are all finite, as training requires."""
        return all_finite([*self.features, self.target]).alias(IS_FINITE)


def _feature_importances(ensemble: Ensemble) -> np.ndarray:
    if not isinstance(ensemble, PipelineModel):
        return ensemble.featureImportances.toArray()
    totals = sum(
        _feature_importances(stage) * stage.getNumTrees
        for stage in ensemble.stages[:-1]
    )
    return totals / (totals.sum() or 1.0)


@dataclass(frozen=True)
class PooledModel:
    """A trained ensemble with the scales and metadata needed to apply or reproduce it.

    ``ensemble`` is None if the training set was empty.
    """

    inputs: ModelInputs
    scales: DataFrame | None
    n_partitions: int
    ensemble: Ensemble | None

    def with_scale(self, rows: DataFrame) -> DataFrame:
        """Join the series scales up front, so that repeated predictions skip the join."""
        return self.inputs.with_scale(rows, self.scales)

    def _features(self) -> Column:
        expects_arrays = isinstance(self.ensemble, BoostedTrees)
        return (
            F.array(*self.inputs.values()) if expects_arrays else self.inputs.vector()
        )

    def predict(self, rows: DataFrame, name: str = "forecast") -> DataFrame:
        """Add the forecast as column ``name``. It is null where a feature is missing."""
        if self.ensemble is None:
            return rows.withColumn(name, F.lit(None).cast("double"))
        vectors = self.with_scale(rows).withColumn("features", self._features())
        forecast = F.col("prediction") * self.inputs.divisor
        if self.inputs.non_negative:
            forecast = F.greatest(forecast, F.lit(0.0))
        return self.ensemble.transform(vectors).select(
            *rows.columns,
            F.when(all_not_null(self.inputs.features), forecast).alias(name),
        )

    def learning_curve(self, rows: DataFrame) -> list[float] | None:
        """Return a boosted model's mean absolute error on ``rows`` after each iteration."""
        examples = self.with_scale(rows).select(
            self._features().alias("features"),
            self.inputs.label().alias("label"),
            self.inputs.divisor.alias("weight"),
            self.inputs.is_finite(),
        )
        examples = filter_finite_rows(examples)
        mean_scale = examples.agg(F.avg("weight")).first()[0]
        if self.ensemble is None or mean_scale is None:
            return None
        errors = self.ensemble.evaluateEachIteration(examples, "absolute")
        return [error * mean_scale for error in errors]

    def importances(self, spark: SparkSession, n: int = TOP_FEATURES) -> DataFrame:
        """Return the top ``n`` features by share of error reduction; empty if no tree splits."""
        scores = _feature_importances(self.ensemble).tolist() if self.ensemble else []
        ranked = sorted(
            zip(self.inputs.features, scores), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [
            (rank, *pair)
            for rank, pair in enumerate(ranked[:n], start=1)
            if any(scores)
        ]
        return spark.createDataFrame(
            rows, "importance_rank int, feature_name string, importance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble, feature list and scales to the new directory ``path``."""
        metadata = {
            "inputs": dataclasses.asdict(self.inputs),
            "n_partitions": self.n_partitions,
        }
        if self.scales is not None:
            self.scales.write.parquet(f"{path}/scales")
        if self.ensemble is not None:
            self.ensemble.write().session(spark).save(f"{path}/ensemble")
            metadata["ensemble"] = type(self.ensemble).__name__
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledModel":
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no completely saved model")
        tuple_fields = {
            n: tuple(metadata["inputs"][n])
            for n in ("features", "scaled_by", "relative")
        }
        inputs = ModelInputs(**metadata["inputs"] | tuple_fields)
        scales = None
        ensemble = None
        if inputs.scaled_by:
            scales = spark.read.parquet(f"{path}/scales")
            scales = broadcast_if_small(scales, scales.count())
        if "ensemble" in metadata:
            ensemble = (
                _ENSEMBLE_TYPES[metadata["ensemble"]]
                .read()
                .session(spark)
                .load(f"{path}/ensemble")
            )
        return cls(inputs, scales, metadata["n_partitions"], ensemble)


def _build_estimator(
    settings: Boosting | Forest,
) -> GBTRegressor | RandomForestRegressor:
    common_params = {
        "weightCol": "weight",
        "featureSubsetStrategy": "all",
        "maxBins": settings.max_bins,
        "maxDepth": settings.max_depth,
        "seed": settings.seed,
    }
    if isinstance(settings, Forest):
        return RandomForestRegressor(
            numTrees=settings.n_trees, maxMemoryInMB=_HISTOGRAM_MB, **common_params
        )
    # MLlib fits each tree to twice the residual, so halve the step size to match the learning rate.
    return GBTRegressor(
        maxIter=settings.n_rounds,
        stepSize=settings.learning_rate / 2,
        lossType="squared",
        **common_params,
    )


def _partition_count(spark: SparkSession, n_rows: int) -> int:
    default_count = max(MIN_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    return int(spark.conf.get(PARTITIONS_SETTING, str(default_count)))


def _arranged(numbers: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort the examples so that their layout depends only on their values."""
    # A dense vector hashes as its type tag (1) followed by its doubles. Match that, so that a row
    # gets the same partition and position whether its features are an array or a vector.
    hash_keys = (F.lit(1), F.col("features").cast("array<double>"), "label")
    partitioned = numbers.repartition(n_partitions, *hash_keys)
    return partitioned.sortWithinPartitions(F.xxhash64(*hash_keys), "features", "label")


def _prepare_mllib_input(numbers: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the examples deterministically and convert their features to MLlib vectors."""
    return _arranged(numbers, n_partitions).withColumn(
        "features", array_to_vector("features")
    )


def _fit_subforests(
    numbers: DataFrame, forest: Forest, n_partitions: int
) -> PipelineModel:
    """Train subforests in parallel, each on all rows, and average over all their trees.

    Every partition builds and shuffles a histogram for every node. Splitting the tasks among
    subforests therefore uses as many cores as a single forest, with a fraction of the histograms.
    Each subforest caches its own copy of the rows, so concurrency is limited by the core count.
    """
    spark = numbers.sparkSession
    tree_offsets = range(0, forest.n_trees, forest.trees_per_part)
    n_tasks = math.ceil(n_partitions / len(tree_offsets))
    max_workers = max(1, round(spark.sparkContext.defaultParallelism / n_tasks))
    examples = checkpoint(_prepare_mllib_input(numbers, max(2, n_tasks)))

    def fit_subforest(tree_offset: int) -> RandomForestRegressionModel:
        settings = dataclasses.replace(
            forest,
            n_trees=min(forest.trees_per_part, forest.n_trees - tree_offset),
            seed=forest.seed + tree_offset * _SEED_STRIDE,
        )
        return (
            _build_estimator(settings)
            .setPredictionCol(f"trees_from_{tree_offset}")
            .fit(examples)
        )

    subforests = map_in_parallel(spark, fit_subforest, tree_offsets, max_workers)
    sum_expr = " + ".join(
        f"{model.getPredictionCol()} * {model.getNumTrees}" for model in subforests
    )
    mean_query = (
        f"SELECT *, ({sum_expr}) / {forest.n_trees} AS prediction FROM __THIS__"
    )
    return PipelineModel([*subforests, SQLTransformer(statement=mean_query)])


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded and materialized once, for reuse across fits.

    ``numbers`` holds the features as arrays. ``examples`` holds the same rows prepared for MLlib,
    and is checkpointed only if the dataset is too small for block boosting.
    """

    inputs: ModelInputs
    scales: DataFrame | None
    n_partitions: int
    n_rows: int
    numbers: DataFrame
    examples: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        inputs: ModelInputs = ModelInputs(),
        period: Column | None = None,
        merge_equal: bool = False,
        n_partitions: int | None = None,
    ) -> "TrainingSet":
        """Encode ``rows``, which must have no missing features. All rows have equal weight.

        ``period`` is each row's zero-based time period, for fits with a training cutoff. Scales
        are computed from period 0 only, so they never leak later data into a fit.

        With ``merge_equal``, rows with identical features are aggregated into one, with their mean
        target as label and their count as weight. For boosting with squared error this is
        equivalent, and much cheaper on sparse series. It is unsuitable for a random forest, which
        bootstraps individual rows.

        ``n_partitions`` defaults to the session's ``PARTITIONS_SETTING`` if set, otherwise to one
        per ``ROWS_PER_PARTITION`` rows. Rows are partitioned and sorted by value, so the model
        depends on the partition count, but not on the core count or the input's partitioning.
        """
        period = F.lit(0) if period is None else period
        scales = inputs.scales(rows.filter(period == 0))
        # Scalar columns are smaller and faster to group by than vectors, so build vectors last.
        feature_cols = [f"feature_{index}" for index in range(len(inputs.features))]
        examples = inputs.with_scale(rows, scales).select(
            *(value.alias(name) for name, value in zip(feature_cols, inputs.values())),
            inputs.label().alias("label"),
            F.lit(1.0).alias("weight"),
            period.alias("period"),
            inputs.is_finite(),
        )
        if merge_equal:
            examples = examples.groupBy(*feature_cols, "period", IS_FINITE).agg(
                F.avg("label").cast("float").alias("label"),
                F.sum("weight").alias("weight"),
            )
        materialized = materialize(examples, "training")
        n_rows = materialized.count()
        n_partitions = n_partitions or _partition_count(rows.sparkSession, n_rows)
        array_examples = (
            filter_finite_rows(materialized)
            .withColumn("features", F.array(*feature_cols))
            .drop(*feature_cols)
        )
        examples = _prepare_mllib_input(array_examples, n_partitions)
        if n_rows <= BLOCK_BOOSTING_ROWS:
            examples = checkpoint(examples)
        return cls(inputs, scales, n_partitions, n_rows, array_examples, examples)

    def fit(
        self, settings: Boosting | Forest = Boosting(), before: int = 1
    ) -> PooledModel:
        """Train a model on the rows whose period is less than ``before``.

        Fits large enough to use every core run sequentially. Spark caches a copy of the rows for
        each, so concurrent fits would be no faster and would evict each other's rows to disk.
        """
        is_train = F.col("period") < before
        train = self.numbers.filter(is_train)
        cores = train.sparkSession.sparkContext.defaultParallelism
        with (
            _LARGE_FIT_LOCK
            if self.n_rows > cores * ROWS_PER_PARTITION
            else nullcontext()
        ):
            if train.isEmpty():
                ensemble = None
            elif (
                isinstance(settings, Forest)
                and settings.n_trees > settings.trees_per_part
            ):
                ensemble = _fit_subforests(train, settings, self.n_partitions)
            elif isinstance(settings, Boosting) and self.n_rows > BLOCK_BOOSTING_ROWS:
                repartition = partial(_arranged, n_partitions=self.n_partitions)
                ensemble = BlockBoosting(settings, repartition).fit(train)
            else:
                ensemble = _build_estimator(settings).fit(
                    self.examples.filter(is_train)
                )
        return PooledModel(self.inputs, self.scales, self.n_partitions, ensemble)


def fit_pooled(
    train: DataFrame,
    inputs: ModelInputs = ModelInputs(),
    settings: Boosting | Forest = Boosting(),
) -> PooledModel:
    """Train one model on all rows of ``train``, which must have no missing features."""
    return TrainingSet.of(train, inputs).fit(settings)
