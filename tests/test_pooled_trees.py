"""Test pooled model training, persistence, recursive forecasting and downstream jobs."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retailcast.columns import STORE_KEYS
from retailcast.operators.pooled_trees import (
    ModelInputs,
    PooledModel,
    TrainingSet,
    fit_pooled,
)
from retailcast.operators.recursive import projected_drivers
from retailcast.plans import products, store_forecasts, store_run
from retailcast.plans.inputs import load_store_features, load_store_sales
from retailcast.settings import Boosting, Forest
from retailcast.sources.exports import EXPECTED_HEADER
from retailcast.sources.keyed_table import KeyedTable
from retailcast.sources.outputs import OutputFolder
from tests import awkward_tables
from tests.awkward_tables import N_DAYS
from tests.support import assert_recursive_features, assert_same_rows, day, table

# These tests check data flow, so a few trees are enough. Accuracy with the default
# settings is tested in test_pooled_accuracy.
FAST_BOOSTING = Boosting(n_rounds=3)
SMALL_FOREST = Forest(n_trees=4, max_depth=4)
MULTIPART_FOREST = Forest(n_trees=5, max_depth=4, trees_per_part=2)
GRAIN = ("store_id", "sale_date")
UNSCALED_INPUTS = ModelInputs(("a", "b"), "y", scaled_by=())


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return load_store_features(spark, awkward_dir).checkpoint()


@pytest.fixture(scope="module")
def usable(history) -> pd.DataFrame:
    """Return the feature rows with actuals, a lag-7 baseline and a count of later distinct dates."""
    pdf = table(history, *GRAIN)
    return pdf.assign(
        actual=pdf.net_sales,
        baseline=pdf.groupby("store_id").net_sales.shift(7),
        dates_after=pdf.sale_date.rank(method="dense", ascending=False) - 1,
    )


@pytest.fixture(scope="module")
def model(history) -> PooledModel:
    return fit_pooled(history, settings=FAST_BOOSTING)


def forecast_with_holdout(
    history, usable, n_holdout_dates: int, settings=FAST_BOOSTING
) -> pd.DataFrame:
    """Return ``usable`` with forecasts from a model fit without the last ``n_holdout_dates`` dates."""
    cutoff_date = usable[usable.dates_after == n_holdout_dates].sale_date.iloc[0]
    fitted = fit_pooled(
        history.where(F.col("sale_date") <= cutoff_date), settings=settings
    )
    return usable.assign(forecast=table(fitted.predict(history), *GRAIN).forecast)


@pytest.mark.parametrize("merge_equal", [False, True])
def test_boosting_applies_learning_rate_and_counts_duplicate_rows(spark, merge_equal):
    rows = [
        (a, b, 100.0 * a + 10 * b + noise)
        for a in (0, 1)
        for b in (0, 1)
        for noise in (-2, 1, 1)
    ]
    train_df = spark.createDataFrame(rows, "a int, b int, y double")
    training_set = TrainingSet.of(train_df, UNSCALED_INPUTS, merge_equal=merge_equal)
    fitted = training_set.fit(Boosting(2, max_depth=1))
    forecasts = table(
        fitted.predict(train_df.select("a", "b").distinct()), "a", "b"
    ).forecast
    assert list(forecasts) == pytest.approx([4.5, 5.5, 104.5, 105.5])


@pytest.mark.parametrize("settings", [FAST_BOOSTING, SMALL_FOREST, MULTIPART_FOREST])
def test_model_does_not_depend_on_partitioning(history, settings):
    model_a, model_b = (
        fit_pooled(history.repartition(n), settings=settings) for n in (1, 5)
    )
    assert_same_rows(table(model_a.predict(history)), table(model_b.predict(history)))


def test_multipart_forest_averages_distinct_trees_and_can_be_reloaded(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id", "id % 20 AS a", "id div 20 AS b", "a * a + b AS y"
    )
    fitted = fit_pooled(df, UNSCALED_INPUTS, MULTIPART_FOREST)
    trees = [tree for stage in fitted.ensemble.stages[:-1] for tree in stage.trees]
    sample_df = df.where("id % 37 = 0")
    forecast_pdf = table(fitted.predict(sample_df), "id")
    feature_vectors = [
        Vectors.dense(a, b) for a, b in zip(forecast_pdf.a, forecast_pdf.b)
    ]
    tree_predictions = {tuple(map(tree.predict, feature_vectors)) for tree in trees}
    assert len(tree_predictions) == MULTIPART_FOREST.n_trees
    assert list(forecast_pdf.forecast) == pytest.approx(
        np.mean(list(tree_predictions), axis=0)
    )

    expected_importances = np.mean(
        [tree.featureImportances.toArray() for tree in trees], axis=0
    )
    importances = table(fitted.importances(spark), "feature_name").importance
    assert list(importances) == pytest.approx(expected_importances)

    fitted.save(spark, str(tmp_path / "model"))
    reloaded = PooledModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(table(reloaded.predict(sample_df), "id"), forecast_pdf)


def test_model_on_large_dataset_does_not_depend_on_parallelism(spark, monkeypatch):
    forecasts = []
    for cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = spark.range(0, 150_000, numPartitions=cores).selectExpr(
            "id", "hash(id) AS a", "hash(id, 1) AS b", "sin(a / 1e9) + b / 1e9 AS y"
        )
        forecasts.append(
            table(
                fit_pooled(df, UNSCALED_INPUTS, FAST_BOOSTING).predict(df), "id"
            ).forecast
        )
    assert forecasts[0].equals(forecasts[1])


def test_training_set_has_per_store_scales_and_uniform_weights(history, usable):
    training_set = TrainingSet.of(history)
    expected_scales = (
        usable.net_sales.abs().groupby(usable.store_id).mean().clip(lower=1)
    )
    assert dict(training_set.scales.collect()) == pytest.approx(
        expected_scales.to_dict()
    )
    assert training_set.examples.groupBy("weight").count().collect() == [
        (1, len(usable))
    ]


def test_reloaded_model_matches_original_predictions(spark, history, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    reloaded = PooledModel.load(spark, str(tmp_path / "model"))
    assert (reloaded.inputs, reloaded.n_partitions) == (
        model.inputs,
        model.n_partitions,
    )
    pdf = table(reloaded.predict(model.predict(history), "reloaded"))
    assert list(pdf.reloaded) == list(pdf.forecast)


def test_recursive_forecast_applies_model_and_is_idempotent(
    spark, awkward_dir, history, usable, model, tmp_path
):
    first_pdf = table(
        store_forecasts.store_recursive_forecast(
            spark, awkward_dir, str(tmp_path), FAST_BOOSTING
        )
    )
    rerun_df = store_forecasts.store_recursive_forecast(
        spark, awkward_dir, str(tmp_path), FAST_BOOSTING
    )
    assert_same_rows(table(rerun_df), first_pdf)

    row_counts = usable.groupby("store_id").size()
    assert (
        set(first_pdf.store_id)
        == set(row_counts[row_counts >= 28].index)
        != set(row_counts.index)
    )
    for store, steps in first_pdf.sort_values("step_no").groupby("store_id"):
        assert_recursive_features(steps, usable[usable.store_id == store].net_sales)
    features_df = rerun_df.join(
        projected_drivers(history, STORE_KEYS), ["store_id", "step_no", "forecast_date"]
    )
    rescored_pdf = table(model.predict(features_df, "expected"))
    assert len(rescored_pdf) == len(first_pdf)
    assert list(rescored_pdf.forecast) == pytest.approx(list(rescored_pdf.expected))


def test_later_run_upserts_and_returns_only_its_own_forecasts(spark, tmp_path):
    reports = [
        row
        for row in awkward_tables.build()["fact_store_daily"]
        if row["store_id"] == 1
    ]
    runs = []
    for n_days in (N_DAYS - 7, N_DAYS):
        snapshot = [
            row
            for row in reports
            if row["sale_date"] and row["sale_date"] < day(n_days)
        ]
        data_dir = awkward_tables.write(
            tmp_path / str(n_days), {"fact_store_daily": snapshot}
        )
        runs.append(
            store_forecasts.store_recursive_forecast(
                spark, data_dir, str(tmp_path), FAST_BOOSTING
            )
        )
    first_pdf, second_pdf = map(table, runs)
    assert sorted(second_pdf.step_no) == list(range(1, 31))
    keys = ["store_id", "forecast_date"]
    output_table = KeyedTable(
        spark, str(tmp_path / "forecasts"), runs[0].schema, keys, "forecast_date"
    )
    expected = pd.concat([first_pdf, second_pdf], ignore_index=True).drop_duplicates(
        keys, keep="last"
    )
    assert 30 < len(expected) < 60
    assert_same_rows(table(output_table.read()), expected)


def test_planned_drivers_override_projected_drivers(
    spark, awkward_dir, history, usable, model
):
    forecast_df = store_forecasts.store_planned_forecast(
        spark, awkward_dir, FAST_BOOSTING
    )
    pdf = table(model.predict(forecast_df, "expected"), "step_no")
    assert list(pdf.forecast) == pytest.approx(list(pdf.expected))
    assert_recursive_features(
        pdf[pdf.store_id == 1], usable[usable.store_id == 1].net_sales
    )

    join_keys = ["store_id", "forecast_date"]
    plans = pd.DataFrame(awkward_tables.build()["driver_plan"]).sort_values(
        ["issued_at", "plan_id"]
    )
    plans = plans.rename(columns={"plan_date": "forecast_date"}).drop_duplicates(
        join_keys, keep="last"
    )
    expected = table(projected_drivers(history, STORE_KEYS)).set_index(join_keys)
    expected.update(plans.set_index(join_keys))
    expected = expected.reset_index().merge(pdf[join_keys])
    expected.loc[
        expected.forecast_date.isin(map(day, awkward_tables.HOLIDAYS)), "is_holiday"
    ] = 1
    assert_same_rows(pdf[expected.columns], expected)


def test_backtest_holds_out_last_thirty_days(spark, awkward_dir, usable, tmp_path):
    backtest_df = store_forecasts.recursive_forecast_backtest(
        spark, awkward_dir, str(tmp_path), FAST_BOOSTING
    )
    pdf = table(backtest_df, "step_no")
    origin = N_DAYS - 31
    train_by_store = usable[usable.sale_date <= day(origin)].groupby("store_id")
    eligible = (train_by_store.size() >= 28) & (
        train_by_store.sale_date.max() == day(origin)
    )
    assert set(pdf.store_id) == set(eligible[eligible].index)
    sales = table(load_store_sales(spark, awkward_dir)).set_index(list(GRAIN)).net_sales
    for store, steps in pdf.groupby("store_id"):
        assert list(steps.forecast_date) == [
            day(origin + step) for step in range(1, 31)
        ]
        assert list(steps.baseline) == pytest.approx(
            np.resize(train_by_store.get_group(store).net_sales[-7:], 30)
        )
        actuals = sales[store].reindex(steps.forecast_date)
        assert list(steps.actual) == pytest.approx(list(actuals), nan_ok=True)
    assert OutputFolder(spark, str(tmp_path)).read("scores").count() == 60


@pytest.mark.parametrize(
    "job, n_changed",
    [
        (store_forecasts.recursive_forecast_backtest, 30),
    ],
)
def test_forecasts_have_no_target_leakage(spark, awkward_dir, tmp_path, job, n_changed):
    modified_tables = awkward_tables.make_tables_with_changed_sales(
        since=day(N_DAYS - n_changed)
    )
    before, after = (
        job(spark, data_dir, boosting=FAST_BOOSTING)
        for data_dir in (awkward_dir, awkward_tables.write(tmp_path, modified_tables))
    )
    assert table(before).actual.sum() != table(after).actual.sum()
    assert_same_rows(table(before.drop("actual")), table(after.drop("actual")))


def test_incremental_scoring_with_saved_model_matches_full_load(
    spark, awkward_dir, model, tmp_path
):
    tables = awkward_tables.build()
    latest_messages = {
        (message["store_id"], message["sale_date"]): message
        for message in sorted(
            tables["store_daily_feed"],
            key=lambda row: (row["received_at"], row["message_id"]),
        )
        if message["store_id"]
        and message["sale_date"]
        and message["sale_date"] >= day(N_DAYS)
    }
    tables["fact_store_daily"] += latest_messages.values()
    loaded_dir = awkward_tables.write(tmp_path / "loaded", tables)
    expected = table(load_store_sales(spark, loaded_dir), *GRAIN).rename(
        columns={"net_sales": "actual"}
    )
    expected["baseline"] = expected.groupby("store_id").actual.shift(7)
    forecasts = table(
        model.predict(load_store_features(spark, loaded_dir)).select(*GRAIN, "forecast")
    )
    expected = expected[expected.sale_date >= day(N_DAYS)].merge(forecasts, how="left")
    assert 0 < expected.forecast.count() < len(expected) == len(latest_messages)
    for _ in range(2):
        scored_df = store_forecasts.saved_model_scoring_job(
            spark, awkward_dir, str(tmp_path / "out"), FAST_BOOSTING
        )
        assert_same_rows(table(scored_df), expected)


def test_product_holdout_is_last_ninety_calendar_days(spark, awkward_dir):
    forecast_pdf = table(
        products.product_demand_forecast(spark, awkward_dir, boosting=FAST_BOOSTING)
    )
    expected = products.product_feature_matrix(spark, awkward_dir).where(
        F.col("sale_date") >= day(110)
    )
    expected = expected.selectExpr(
        "store_id",
        "product_id",
        "sale_date",
        "units AS actual",
        "bigint(lag_7) AS baseline",
    )
    assert_same_rows(forecast_pdf.drop(columns="forecast"), table(expected))
    assert forecast_pdf.forecast.ge(0).all()


def test_product_forecast_uses_chain_wide_unit_history(spark, awkward_dir):
    pdf = table(
        products.product_recursive_forecast(spark, awkward_dir, FAST_BOOSTING),
        "step_no",
    )
    sales_pdf = pd.DataFrame(awkward_tables.build()["fact_store_product_daily"])
    assert set(pdf.product_id) == {1, 2, 3, 4, 5} and pdf.forecast.ge(0).all()
    for product, steps in pdf.groupby("product_id"):
        units = (
            sales_pdf[sales_pdf.product_id == product].groupby("sale_date").units.sum()
        )
        assert_recursive_features(
            steps, units.reindex([day(t) for t in range(200)], fill_value=0)
        )
        assert steps.forecast_date.iloc[0] == day(200)


def test_store_product_forecast_uses_per_store_unit_history(
    spark, awkward_dir, tmp_path
):
    forecast_df = products.store_product_forecast_job(
        spark, awkward_dir, str(tmp_path), FAST_BOOSTING
    )
    pdf = table(forecast_df, "step_no")
    keys = ("store_id", "product_id", "forecast_date")
    output_table = KeyedTable(
        spark, str(tmp_path / "forecasts"), forecast_df.schema, keys, "forecast_date"
    )
    assert_same_rows(table(output_table.read()), pdf)
    sales_rows = awkward_tables.build()["fact_store_product_daily"]
    valid_rows = [
        row for row in sales_rows if None not in map(row.get, ("product_id", *GRAIN))
    ]
    pairs = pd.DataFrame(valid_rows).groupby(["store_id", "product_id"])
    eligible = pairs.sale_date.min() <= day(200 - 56)
    forecasts = pdf.groupby(["store_id", "product_id"])
    assert (
        set(forecasts.groups) == set(eligible[eligible].index)
        and pdf.forecast.ge(0).all()
    )
    for pair, steps in forecasts:
        units = pairs.get_group(pair).groupby("sale_date").units.sum()
        assert_recursive_features(
            steps, units.reindex([day(t) for t in range(200)], fill_value=0)
        )


@pytest.mark.parametrize(
    "job", [products.product_demand_forecast, products.store_product_forecast_job]
)
def test_product_training_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, monkeypatch, job
):
    df_class, method_sizes = type(spark.range(0)), []
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        generated_code = debug.codegenString(df._jdf.queryExecution().executedPlan())
        method_sizes.extend(
            map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code))
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    job(spark, awkward_dir, boosting=Boosting(n_rounds=1))
    assert 0 < min(method_sizes) and max(method_sizes) < 8000


def test_exports_with_store_codes_run_end_to_end(spark, tmp_path):
    history_lengths = {"7": 70, "007": 56, ' "S,7" ': 55, "": 70}
    lines = [
        f"{code},{day(t)},{100 + t},1,0,0,0,0,0,0,0,0,{t % 7},1,"
        for code, n_days in history_lengths.items()
        for t in range(70 - n_days, 70)
    ]
    (tmp_path / "all.csv").write_text("\n".join([EXPECTED_HEADER, *lines]))
    out = OutputFolder(spark, str(tmp_path / "out"))
    pdf = table(
        store_run.run_store_exports(
            str(tmp_path / "all.csv"), out, 12, 4, 2, FAST_BOOSTING
        )
    )
    summary = pdf.groupby("stage_name").agg(
        {"sale_date": ["min", "max", "size"], "store_code": set}
    )
    assert {stage: tuple(values) for stage, *values in summary.itertuples()} == {
        "holdout": (day(58), day(69), 36, {"7", "007", "S,7"}),
        "Window_1": (day(62), day(65), 12, {"7", "007", "S,7"}),
        "Window_2": (day(66), day(69), 12, {"7", "007", "S,7"}),
        "future": (day(70), day(73), 8, {"7", "007"}),
        "too_short": (day(69), day(69), 1, {"S,7"}),
    }
    scored_pdf = pdf.dropna()
    assert len(scored_pdf) == 60 and set(scored_pdf.actual - scored_pdf.baseline) == {7}
    # Trees cannot extrapolate beyond the training sales, so the max forecast reveals the cutoff.
    max_forecast = pdf[pdf.store_code == "7"].groupby("stage_name").forecast.max()
    assert list(max_forecast.sort_values().index) == [
        "holdout",
        "Window_1",
        "Window_2",
        "future",
    ]
    assert max_forecast.holdout <= 157.001 and max_forecast.Window_2 <= 165.001
    assert (out.read("scores").count(), out.read("future_forecasts").count()) == (18, 8)
