"""Check that training bounds partition sizes and in-memory data copies as the row count grows.

The partition size is scaled down so that a few hundred rows simulate millions.
"""

import math
import time
from types import SimpleNamespace

import pytest
from pyspark import SparkContext
from pyspark.ml import Estimator

from retailcast.operators import pooled_trees
from retailcast.operators.pooled_trees import (
    PARTITIONS_SETTING,
    ModelInputs,
    TrainingSet,
)
from retailcast.plans import products, store_forecasts
from retailcast.settings import Forest

PARTITION_ROWS = 20
UNSCALED_INPUTS = ModelInputs(("a", "b"), "y", scaled_by=())


class FitReached(Exception):
    """Raised by the mocked ``Estimator.fit`` to stop a job before training starts."""


@pytest.fixture(autouse=True)
def scaled_down(monkeypatch):
    monkeypatch.setattr(
        pooled_trees, "ROWS_PER_PARTITION", PARTITION_ROWS, raising=False
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


@pytest.fixture
def fits(monkeypatch) -> list[SimpleNamespace]:
    """Mock ``Estimator.fit`` to record each call's row count, partition count and concurrency."""
    calls, active_fits = [], []

    def mock_fit(estimator, train_df):
        active_fits.append(estimator)
        n_rows = train_df.count()
        n_partitions = train_df.rdd.getNumPartitions()
        time.sleep(0.2)
        calls.append(
            SimpleNamespace(
                n_rows=n_rows, n_partitions=n_partitions, at_once=len(active_fits)
            )
        )
        active_fits.remove(estimator)
        raise FitReached

    monkeypatch.setattr(Estimator, "fit", mock_fit)
    return calls


def make_grid_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id % 20 AS a", "id div 20 AS b", "a + b AS y"
    )


@pytest.mark.parametrize("n_rows, n_partitions", [(10, 4), (101, 6), (400, 20)])
def test_partition_count_scales_with_row_count(spark, n_rows, n_partitions):
    training_set = TrainingSet.of(make_grid_df(spark, n_rows), UNSCALED_INPUTS)
    assert (
        training_set.n_partitions
        == training_set.examples.rdd.getNumPartitions()
        == n_partitions
    )


def test_uses_configured_partition_count(spark):
    spark.conf.set(PARTITIONS_SETTING, "3")
    try:
        assert (
            TrainingSet.of(make_grid_df(spark, 400), UNSCALED_INPUTS).n_partitions == 3
        )
    finally:
        spark.conf.unset(PARTITIONS_SETTING)


def test_large_forest_fits_subforests_sequentially_on_all_rows(spark, fits):
    with pytest.raises(FitReached):
        TrainingSet.of(make_grid_df(spark, 400), UNSCALED_INPUTS).fit(Forest())
    assert [(fit.n_rows, fit.n_partitions, fit.at_once) for fit in fits] == [
        (400, 5, 1)
    ] * 4


def test_partition_count_uses_deduplicated_row_count(spark):
    training_set = TrainingSet.of(
        make_grid_df(spark, 200).union(make_grid_df(spark, 200)),
        UNSCALED_INPUTS,
        merge_equal=True,
    )
    assert training_set.n_partitions == 10
    assert training_set.examples.groupBy("weight").count().collect() == [(2, 200)]


@pytest.mark.parametrize(
    "job",
    [
        products.product_demand_forecast,
        products.store_product_forecast_job,
        store_forecasts.saved_model_scoring_job,
        store_forecasts.store_planned_forecast,
        store_forecasts.store_recursive_forecast,
        store_forecasts.recursive_forecast_backtest,
    ],
)
def test_jobs_train_on_partitions_of_bounded_size(spark, awkward_dir, fits, job):
    with pytest.raises(FitReached):
        job(spark, awkward_dir)
    (fit,) = fits
    assert fit.n_partitions == math.ceil(fit.n_rows / PARTITION_ROWS) > 4
