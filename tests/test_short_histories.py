"""Test that model-fitting queries handle insufficient or empty history."""

import pytest

from retailcast import catalog

MODEL_QUERIES = sorted(
    name for name in catalog.discover_queries() if not catalog.get_query_sql(name)
)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_empty_tables_produce_no_estimates(result):
    assert result.select_dtypes("float").isna().all(axis=None)


@pytest.mark.parametrize("folder", ["forty_days_dir"])
@pytest.mark.parametrize(
    "name, n_rows",
    {
        "sarima_search_job": 40,
        "sarimax_drivers_job": 40,
        "tree_models_job": 12,
        "walk_forward_job": 12,
        "future_forecast_job": 0,
        "forest_feature_importance": 0,
        "store_sarima_forecast": 0,
        "product_demand_forecast": 12,
    }.items(),
)
def test_forecasts_are_null_without_training_rows(result, n_rows):
    assert len(result) == n_rows
    assert result.filter(regex="forecast$").isna().all(axis=None)
