"""Tests for the chain workflow: model forecasts, output reports and restarts."""

import dataclasses
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from retailcast.columns import CALENDAR_FIELDS, DRIVERS, FEATURES
from retailcast.operators.pooled_trees import PooledModel, TrainingSet
from retailcast.plans import chain_jobs, chain_models, chain_series
from retailcast.plans.chain_history import CHAIN_INPUTS, CHAIN_PARTITIONS
from retailcast.plans.chain_stages import STAGES
from retailcast.plans.full_run import full_run_with_restart, run_stages
from retailcast.runtime import map_in_parallel, run_in_parallel
from retailcast.settings import Boosting, ChainSettings, Forest
from retailcast.sources.schemas import SchemaError
from tests import awkward_tables, brute_force
from tests.awkward_tables import N_DAYS
from tests.support import (
    assert_recursive_features,
    assert_same_rows,
    day,
    mean_absolute_error,
    table,
)

# Small models for tests that check data flow rather than accuracy.
FAST_SETTINGS = ChainSettings(
    boosting=Boosting(n_rounds=3), forest=Forest(n_trees=4, max_depth=4)
)


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("workflow")


@pytest.fixture(scope="module")
def summary(spark, sample_dir, run_dir) -> pd.DataFrame:
    return table(full_run_with_restart(spark, sample_dir, str(run_dir)), "stage_no")


@pytest.fixture(scope="module")
def written(spark, run_dir, summary):
    """Return a function that reads an output table of the restarted run."""
    return lambda name, *order: table(spark.read.parquet(str(run_dir / name)), *order)


@pytest.fixture(scope="module")
def sales(spark, sample_dir) -> np.ndarray:
    series = table(chain_series.chain_daily_sales(spark, sample_dir), "sale_date")
    return series.net_sales.to_numpy()


@pytest.fixture(scope="module")
def features(spark, sample_dir) -> pd.DataFrame:
    return table(chain_series.chain_feature_matrix(spark, sample_dir), "sale_date")


@pytest.fixture(scope="module")
def models(spark, features) -> dict[tuple, PooledModel]:
    """Train reference models, keyed by (settings, number of trailing days held out)."""
    configs = [
        (Forest(), 90),
        *((Boosting(), n_holdout) for n_holdout in range(0, 181, 30)),
    ]

    def train(settings, n_holdout):
        train_df = spark.createDataFrame(features[: len(features) - n_holdout])
        return TrainingSet.of(
            train_df, CHAIN_INPUTS, n_partitions=CHAIN_PARTITIONS
        ).fit(settings)

    return dict(
        zip(configs, map_in_parallel(spark, lambda config: train(*config), configs))
    )


@pytest.fixture(scope="module")
def predicted(spark, models):
    """Return a function that generates predictions from one of the reference ``models``."""

    def predict(pdf: pd.DataFrame, n_holdout: int, settings=Boosting()) -> np.ndarray:
        features_df = spark.createDataFrame(pdf[list(FEATURES)])
        return table(
            models[settings, n_holdout].predict(features_df)
        ).forecast.to_numpy()

    return predict


def test_restart_reruns_only_incomplete_stages(summary):
    assert list(summary.stage_name) == list(STAGES)
    assert list(summary.attempt_no) == [1] * 4 + [2] * 5
    assert list(summary.rows_written[2:]) == [2, 3, 90, 90, 90, 180, 30]


def test_rerunning_a_completed_run_is_a_no_op(spark, sample_dir, run_dir, summary):
    files_before = sorted(run_dir.rglob("*.parquet"))
    rerun_summary_df = run_stages(
        spark, f"{sample_dir}/fact_store_daily.parquet", str(run_dir)
    )
    assert_same_rows(table(rerun_summary_df), summary)
    assert sorted(run_dir.rglob("*.parquet")) == files_before


def test_run_rejects_different_input_and_unknown_stages(
    spark, awkward_dir, run_dir, summary
):
    other_input = f"{awkward_dir}/fact_store_daily.parquet"
    with pytest.raises(FileExistsError, match="another input"):
        run_stages(spark, other_input, str(run_dir))
    with pytest.raises(ValueError, match="Choose stages from"):
        run_stages(spark, other_input, str(run_dir), ["audit"])


def test_run_fails_before_writing_if_a_column_is_missing(spark, tmp_path):
    (tmp_path / "reports.csv").write_text("StoreID,Date,StoreUnits\n1,2024-01-01,5\n")
    with pytest.raises(
        SchemaError, match="lacks required columns: store_net_sales, avg_discount"
    ):
        run_stages(spark, str(tmp_path / "reports.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("folder", ["sample_dir"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_output_after_restart_matches_standalone_job(written, name, result):
    assert_same_rows(written(f"{name}/result"), result)


def test_overview_and_diagnostics_write_their_reports(written, sales):
    expected_counts = {
        "sales_overview_job/statistics": 3,
        "sales_overview_job/null_counts": 9,
        "sales_overview_job/weekday_profile": 7,
        "sales_overview_job/monthly_profile": 12,
        "sales_overview_job/holiday_impact": 2,
        "sales_overview_job/top_bottom_stores": 10,
        "series_diagnostics_job/decomposition": len(sales),
        "series_diagnostics_job/differences": len(sales) - 1,
        "series_diagnostics_job/acf": 61,
        "series_diagnostics_job/pacf": 61,
    }
    assert {name: len(written(name)) for name in expected_counts} == expected_counts
    assert written("sales_overview_job/date_count").distinct_dates[0] == len(sales)


def test_stationarity_tests_match_brute_force(written, sales):
    adf_results = written("series_diagnostics_job/result").set_index("series_form")
    for form, series in (("level", sales), ("first_difference", np.diff(sales))):
        actual = tuple(adf_results.loc[form, ["adf_stat", "used_lags", "n_obs"]])
        assert actual == pytest.approx(brute_force.dickey_fuller(series))


@pytest.mark.parametrize("stage", ["sarima_search_job", "sarimax_drivers_job"])
def test_arima_forecasts_track_the_holdout(written, sales, stage):
    rows = written(f"{stage}/result", "sale_date")
    assert rows.actual.to_numpy() == pytest.approx(sales[-90:])
    assert rows.baseline.to_numpy() == pytest.approx(sales[-97:-7])
    assert rows.forecast.corr(rows.actual) > 0.7
    maes = [
        mean_absolute_error(rows, "forecast"),
        mean_absolute_error(rows, "baseline"),
    ]
    assert maes[0] < 1.5 * maes[1]
    assert list(written(f"{stage}/scores", "mae_rank").mae) == pytest.approx(
        sorted(maes)
    )


def test_grid_search_reports_the_lowest_aic(spark, sample_dir, written):
    grid = table(chain_models.sarima_grid(spark, sample_dir), "aic")
    assert grid.aic.count() == 144
    best_order = grid[["model_order", "aic"]][:1].assign(converged=True)
    assert_same_rows(written("sarima_search_job/best_order"), best_order)


def test_sarimax_coefficients_have_expected_signs(spark, sample_dir, written):
    top_params = written("sarimax_drivers_job/top_parameters", "magnitude_rank")
    assert (
        len(top_params) == 15 and top_params.coefficient.abs().is_monotonic_decreasing
    )
    coefficients = top_params.set_index("term_name").coefficient
    assert coefficients.is_holiday > 0 > coefficients.stockout_sku_share
    assert_same_rows(
        table(chain_models.sarimax_top_coefficients(spark, sample_dir)), top_params
    )


def test_tree_models_train_on_rows_before_the_holdout(written, features, predicted):
    rows = written("tree_models_job/result", "sale_date")
    holdout = features[-90:]
    assert list(rows.sale_date) == list(holdout.sale_date)
    assert list(rows.baseline) == pytest.approx(list(features.net_sales[-97:-7]))
    assert rows.boosting_forecast.to_numpy() == pytest.approx(predicted(holdout, 90))
    assert rows.forest_forecast.to_numpy() == pytest.approx(
        predicted(holdout, 90, Forest())
    )
    assert (
        written("tree_models_job/scores", "mae_rank").model_name[2]
        == "seasonal_naive_7"
    )


@pytest.mark.parametrize("folder, name", [("sample_dir", "forest_feature_importance")])
def test_forest_assigns_high_importance_to_weekly_features(written, result):
    ranked = result.sort_values("importance_rank")
    assert list(ranked.importance_rank) == list(range(1, 16))
    assert (
        ranked.importance.is_monotonic_decreasing
        and 15 / 17 <= ranked.importance.sum() <= 1
    )
    weekly_features = ranked[
        ranked.feature_name.isin(["lag_7", "lag_14", "lag_28", "day_of_week"])
    ]
    assert weekly_features.importance.sum() > 0.4
    assert_same_rows(written("tree_models_job/feature_importance"), ranked)


def test_walk_forward_uses_an_expanding_training_window(written, features, predicted):
    rows = written("walk_forward_job/result", "sale_date")
    for fold_no, fold in rows.groupby("fold_no"):
        start = len(features) - 30 * (7 - fold_no)
        holdout = features[start : start + 30]
        assert list(fold.sale_date) == list(holdout.sale_date)
        assert fold.forecast.to_numpy() == pytest.approx(
            predicted(holdout, len(features) - start)
        )
    window_scores = written("walk_forward_job/window_scores", "fold_no")
    assert list(window_scores.window_name) == [
        f"Window_{number}" for number in range(1, 7)
    ]
    (average_scores,) = written("walk_forward_job/average_scores").itertuples()
    assert average_scores.avg_model_rmse == pytest.approx(
        window_scores.model_rmse.mean()
    )
    assert average_scores.avg_model_mae == pytest.approx(
        mean_absolute_error(rows, "forecast")
    )
    assert average_scores.avg_model_mae < average_scores.avg_baseline_mae


def test_future_forecast_is_recursive(spark, sample_dir, written, features, predicted):
    rows = written("future_forecast_job/result", "step_no")
    assert_recursive_features(rows, features.net_sales)
    driver_cols = ["step_no", "forecast_date", *DRIVERS, *CALENDAR_FIELDS]
    assert_same_rows(
        rows[driver_cols], table(chain_series.future_drivers(spark, sample_dir))
    )
    assert rows.forecast.to_numpy() == pytest.approx(predicted(rows, 0))
    assert rows.forecast.mean() == pytest.approx(rows.roll_mean_28[0], rel=0.25)


@pytest.mark.parametrize("folder, name", [("sample_dir", "chain_holiday_forecast")])
def test_future_forecast_uses_known_holidays(
    sample_dir, written, features, predicted, result
):
    rows = result.sort_values("step_no", ignore_index=True)
    holiday_dates = pd.read_parquet(
        f"{sample_dir}/holiday_calendar.parquet"
    ).holiday_date
    assert list(rows.is_holiday) == list(rows.forecast_date.isin(holiday_dates))
    assert_recursive_features(rows, features.net_sales)
    assert rows.forecast.to_numpy() == pytest.approx(predicted(rows, 0))
    without_holidays = written("future_forecast_job/result", "step_no")
    first_holiday = rows.is_holiday.argmax()
    assert_same_rows(rows[:first_holiday], without_holidays[:first_holiday])
    assert rows.forecast[first_holiday] > without_holidays.forecast[first_holiday]


@pytest.mark.parametrize("folder", ["sample_dir"])
@pytest.mark.parametrize(
    "name, report",
    [
        ("sarima_vs_baseline", "sarima_search_job/scores"),
        ("sarimax_vs_baseline", "sarimax_drivers_job/scores"),
        ("ml_vs_baseline", "tree_models_job/scores"),
        ("walk_forward_backtest", "walk_forward_job/window_scores"),
        ("walk_forward_average", "walk_forward_job/average_scores"),
    ],
)
def test_comparison_query_matches_job_report(written, result, report):
    assert_same_rows(result, written(report))


def test_period_settings_propagate_to_stages(spark, awkward_dir, tmp_path):
    settings = dataclasses.replace(
        FAST_SETTINGS, holdout=21, horizon=8, n_folds=2, fold_size=10
    )
    input_path = f"{awkward_dir}/fact_store_daily.parquet"
    stages = list(STAGES)[4:]
    summary_df = run_stages(spark, input_path, str(tmp_path), stages, settings=settings)
    assert list(table(summary_df, "stage_no").rows_written) == [21, 21, 21, 20, 8]


def test_leaderboard_scores_all_models_on_the_same_days(spark, awkward_dir):
    full_boosting = ChainSettings(forest=FAST_SETTINGS.forest)
    leaderboard, tree_rows = run_in_parallel(
        spark,
        lambda: table(
            chain_models.all_model_leaderboard(spark, awkward_dir), "mae_rank"
        ),
        lambda: table(
            chain_jobs.tree_models_job(spark, awkward_dir, settings=full_boosting)
        ),
    )
    sarima_rows = table(chain_jobs.sarima_search_job(spark, awkward_dir))
    joined = sarima_rows.merge(
        tree_rows[["sale_date", "boosting_forecast"]], on="sale_date"
    )
    assert list(leaderboard.n_scored) == [len(joined)] * 7 and len(joined) == 89
    assert leaderboard.mae.is_monotonic_increasing
    maes = leaderboard.set_index("model_name").mae
    assert maes.sarima == pytest.approx(mean_absolute_error(joined, "forecast"))
    assert maes.gradient_boosting == pytest.approx(
        mean_absolute_error(joined, "boosting_forecast")
    )
    assert list(leaderboard.baseline_mae) == pytest.approx(
        [mean_absolute_error(joined, "baseline")] * 7
    )
    assert set(leaderboard[leaderboard.horizon_kind == "multi_step"].model_name) == {
        "sarima",
        "sarimax",
    }


@pytest.mark.parametrize(
    "job, n_changed",
    [
        (chain_jobs.sarima_search_job, 90),
        (chain_jobs.sarimax_drivers_job, 90),
        (chain_jobs.tree_models_job, 1),
        (chain_jobs.walk_forward_job, 1),
    ],
)
def test_forecasts_have_no_target_leakage(spark, awkward_dir, tmp_path, job, n_changed):
    changed_tables = awkward_tables.make_tables_with_changed_sales(
        since=day(N_DAYS - n_changed)
    )
    changed_dir = awkward_tables.write(tmp_path, changed_tables)
    before, after = (
        table(job(spark, data_dir, settings=FAST_SETTINGS), "sale_date")
        for data_dir in (awkward_dir, changed_dir)
    )
    assert before.actual.iloc[-1] != after.actual.iloc[-1]
    assert_same_rows(
        *(rows.drop(columns=["actual", "baseline"]) for rows in (before, after))
    )
