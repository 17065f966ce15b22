"""Test holdout accuracy of pooled models with default settings on the sample tables."""

import pytest

from tests.support import mean_absolute_error

pytestmark = [pytest.mark.slow, pytest.mark.parametrize("folder", ["sample_dir"])]


@pytest.mark.parametrize(
    "name",
    [
        "saved_model_scoring_job",
        "recursive_forecast_backtest",
        "product_demand_forecast",
    ],
)
def test_every_model_beats_seasonal_naive(result):
    errors = [
        mean_absolute_error(result, column)
        for column in result
        if column.endswith("forecast")
    ]
    assert max(errors) < mean_absolute_error(result, "baseline")
    assert len(set(errors)) == len(errors)


@pytest.mark.parametrize(
    "name", ["store_recursive_forecast", "product_recursive_forecast"]
)
def test_recursive_forecasts_stay_near_recent_mean(result):
    recent_mean = result[result.step_no == 1].roll_mean_28.mean()
    assert result.forecast.mean() == pytest.approx(recent_mean, rel=0.25)
    assert result.groupby("step_no").forecast.mean().nunique() == 30
