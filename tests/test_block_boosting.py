"""Tests that block boosting matches MLlib's trees and is used for all large training sets."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor

from retailcast.operators import pooled_trees
from retailcast.operators.pooled_trees import ModelInputs, PooledModel, TrainingSet
from retailcast.plans import products
from retailcast.settings import Boosting
from tests.support import assert_same_rows, table

INPUTS = ModelInputs(
    ("a", "b", "sparse", "weekday", "flag", "constant"), "y", scaled_by=()
)


@pytest.fixture
def treat_as_large(monkeypatch):
    """Return a function that forces block boosting at any size and makes MLlib's GBT fit fail."""

    def force_block_boosting():
        monkeypatch.setattr(pooled_trees, "BLOCK_BOOSTING_ROWS", 0, raising=False)
        monkeypatch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("boosted row by row")
        )

    return force_block_boosting


@pytest.fixture(scope="module")
def rows(spark):
    """Build continuous, sparse, low-cardinality and constant features, with some duplicates."""
    return spark.range(4000).selectExpr(
        "id",
        "hash(id % 3000) / 1e9 AS a",
        "hash(id % 3000, 1) / 1e9 AS b",
        "greatest(hash(id % 3000, 2) / 1e9 - 1, 0) AS sparse",
        "id % 3000 % 7 AS weekday",
        "id % 2 AS flag",
        "5 AS constant",
        "sin(a) + b * flag + 3 * sparse - weekday / 3 + hash(id, 3) / 4e9 AS y",
    )


@pytest.mark.parametrize(
    "settings, merge_equal",
    [
        (Boosting(14), False),
        (Boosting(8, 2, 0.3), True),
        (Boosting(2, 5, max_bins=16), False),
    ],
)
def test_block_boosting_matches_mllib_forecasts(
    rows, treat_as_large, settings, merge_equal
):
    training_set = TrainingSet.of(rows, INPUTS, merge_equal=merge_equal)
    expected = training_set.fit(settings)
    treat_as_large()
    actual = training_set.fit(settings)
    assert_same_rows(
        table(actual.predict(rows), "id"), table(expected.predict(rows), "id")
    )
    assert actual.learning_curve(rows) == pytest.approx(expected.learning_curve(rows))


def test_model_is_unchanged_by_parallelism_and_reloading(
    spark, rows, treat_as_large, monkeypatch, tmp_path
):
    treat_as_large()
    training_set = TrainingSet.of(rows, INPUTS)
    original_model = training_set.fit(Boosting(3))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    training_set.fit(Boosting(3)).save(spark, str(tmp_path / "model"))
    reloaded_model = PooledModel.load(spark, str(tmp_path / "model"))
    predictions = table(reloaded_model.predict(original_model.predict(rows), "second"))
    assert list(predictions.second) == list(predictions.forecast)
    importances = (
        table(reloaded_model.importances(spark)).set_index("feature_name").importance
    )
    assert (
        importances.sum() == pytest.approx(1)
        and importances["a"] > importances["constant"] == 0
    )


@pytest.mark.parametrize("level", [0.0, -2.5, 1e30])
def test_single_training_row_yields_constant_forecast(
    spark, rows, treat_as_large, level
):
    treat_as_large()
    single_row_df = (
        rows.filter("id = 0").drop("y").selectExpr("*", f"double({level}) AS y")
    )
    model = TrainingSet.of(single_row_df, INPUTS).fit(Boosting(2))
    null_feature_df = (
        rows.filter("id < 3").drop("a").selectExpr("*", "nullif(id, 1) AS a")
    )
    forecasts = table(model.predict(null_feature_df), "id").forecast
    assert list(forecasts) == pytest.approx([level, np.nan, level], nan_ok=True)
    assert model.importances(spark).isEmpty()


def test_recursive_store_product_forecasts_match_mllib(
    spark, awkward_dir, treat_as_large
):
    def run_forecast():
        settings = Boosting(3, max_depth=2)
        return table(
            products.store_product_forecast_job(spark, awkward_dir, boosting=settings)
        )

    expected = run_forecast()
    treat_as_large()
    assert_same_rows(run_forecast(), expected)
