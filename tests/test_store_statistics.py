"""Spark tests for per-store stationarity, regressions and classical forecasts on edge-case data."""

import numpy as np
import pandas as pd
import pytest

from retailcast.columns import STORE_KEYS, REGRESSORS
from retailcast.estimators.arima import Order
from retailcast.operators.features import regressor_matrix
from retailcast.operators.stationarity import p_value
from retailcast.plans import store_diagnostics, store_statistical
from retailcast.plans.inputs import load_store_drivers, load_store_sales
from retailcast.sources.outputs import OutputFolder
from tests import awkward_tables, brute_force
from tests.awkward_tables import (
    CONSTANT_STORE,
    LARGE_ID_STORE,
    N_DAYS,
    PERIODIC_STORE,
    SILENT_STORE,
)
from tests.support import assert_same_rows, day, mean_absolute_error, table

ZERO_VARIANCE_STORES = {CONSTANT_STORE, SILENT_STORE}


@pytest.fixture(scope="module")
def sales(spark, awkward_dir) -> dict[int, np.ndarray]:
    sales_pdf = table(load_store_sales(spark, awkward_dir), "store_id", "sale_date")
    return {
        store: store_pdf.net_sales.to_numpy()
        for store, store_pdf in sales_pdf.groupby("store_id")
    }


@pytest.fixture(scope="module")
def long_sales(sales) -> dict[int, np.ndarray]:
    return {store: values for store, values in sales.items() if len(values) >= 150}


@pytest.fixture(scope="module")
def grid(spark, awkward_dir) -> pd.DataFrame:
    return table(
        store_statistical.store_sarima_grid(spark, awkward_dir),
        "store_id",
        "model_order",
    )


def check_adf(row, series: np.ndarray) -> None:
    if len(series) < 30 or row.store_id in (*ZERO_VARIANCE_STORES, PERIODIC_STORE):
        assert {
            row.adf_stat,
            row.p_value,
            row.used_lags,
            row.n_obs,
            row.is_stationary,
        } == {None}
    else:
        expected = brute_force.dickey_fuller(series)
        assert (row.adf_stat, row.used_lags, row.n_obs) == pytest.approx(expected)
        assert row.is_stationary == (row.p_value <= 0.05)


def test_adf_returns_one_row_per_store(spark, awkward_dir, sales):
    rows = store_diagnostics.store_adf_test(spark, awkward_dir).collect()
    assert sorted(row.store_id for row in rows) == sorted(sales)
    for row in rows:
        check_adf(row, sales[row.store_id])
    store_row = next(row for row in rows if row.store_id == 1)
    assert (store_row.crit_1, store_row.crit_5, store_row.crit_10) == pytest.approx(
        (-3.45, -2.87, -2.57), abs=0.005
    )


def test_differenced_adf_returns_one_row_per_store_and_lag(spark, awkward_dir, sales):
    rows = store_diagnostics.store_adf_differenced(spark, awkward_dir).collect()
    assert sorted((row.store_id, row.diff_lag) for row in rows) == [
        (store, lag) for store in sorted(sales) for lag in (1, 7)
    ]
    for row in rows:
        values = sales[row.store_id]
        check_adf(row, values[row.diff_lag :] - values[: -row.diff_lag])


@pytest.mark.parametrize(
    "statistic, chance",
    [
        (-3.43035, 0.01),
        (-2.86154, 0.05),
        (-2.56677, 0.10),
        (-0.44, 0.90),
        (-20, 0),
        (3, 1),
    ],
)
def test_p_value_matches_tabulated_percentiles(statistic, chance):
    assert p_value(statistic) == pytest.approx(chance, rel=0.01)


def test_driver_regression_matches_least_squares(spark, awkward_dir):
    actual_pdf = table(store_diagnostics.store_driver_regression(spark, awkward_dir))
    regressors_pdf = table(
        regressor_matrix(load_store_drivers(spark, awkward_dir), STORE_KEYS)
    )
    assert set(actual_pdf.store_id) == {1, 2, 3, -4, 7, 8, 12, 13, LARGE_ID_STORE}
    for store, terms_pdf in actual_pdf.groupby("store_id"):
        store_pdf = regressors_pdf[regressors_pdf.store_id == store].assign(
            intercept=1.0
        )
        features = [
            "intercept",
            *(name for name in REGRESSORS if store_pdf[name].round(9).nunique() > 1),
        ]
        weights = np.linalg.lstsq(store_pdf[features], store_pdf.net_sales)[0]
        coefficients = terms_pdf.set_index("term_name").coefficient
        assert len(coefficients) == 15
        assert coefficients.dropna().to_dict() == pytest.approx(
            dict(zip(features, weights)), abs=1e-6
        )
        r_squared = (
            1
            - (store_pdf.net_sales - store_pdf[features] @ weights).var()
            / store_pdf.net_sales.var()
        )
        assert terms_pdf.r_squared.to_numpy() == pytest.approx(r_squared)


def check_holdout(forecasts_pdf: pd.DataFrame, long_sales: dict) -> None:
    assert set(forecasts_pdf.store_id) == set(long_sales)
    for store, store_pdf in forecasts_pdf.groupby("store_id"):
        assert store_pdf.actual.to_numpy() == pytest.approx(long_sales[store][-90:])
        assert store_pdf.baseline.to_numpy() == pytest.approx(long_sales[store][-97:-7])


def test_holt_winters_forecasts_match_reported_smoothing_parameters(
    spark, awkward_dir, long_sales
):
    forecasts_pdf = table(
        store_statistical.store_holt_winters_forecast(spark, awkward_dir), "sale_date"
    )
    check_holdout(forecasts_pdf, long_sales)
    for store, store_pdf in forecasts_pdf.groupby("store_id"):
        (smoothing_params,) = (
            store_pdf[["alpha", "beta", "gamma"]].drop_duplicates().to_numpy()
        )
        _, expected = brute_force.holt_winters(
            long_sales[store][:-90], *smoothing_params, horizon=90
        )
        assert store_pdf.forecast.to_numpy() == pytest.approx(expected)


def test_grid_search_covers_all_orders_and_flags_lowest_aic(grid, long_sales):
    assert grid.groupby("store_id").model_order.nunique().to_dict() == dict.fromkeys(
        long_sales, 144
    )
    for store, fits_pdf in grid.groupby("store_id"):
        if store in ZERO_VARIANCE_STORES:
            assert (
                fits_pdf[["n_used", "sigma2", "log_likelihood", "aic"]]
                .isna()
                .all(axis=None)
            )
            assert not fits_pdf.is_best.any()
        else:
            assert list(fits_pdf.index[fits_pdf.is_best]) == [fits_pdf.aic.idxmin()]
    assert (
        grid[~grid.store_id.isin([*ZERO_VARIANCE_STORES, PERIODIC_STORE])]
        .aic.notna()
        .all()
    )


def test_grid_search_likelihoods_are_gaussian(grid, long_sales):
    for fit in grid.dropna().itertuples():
        order = Order(*map(int, fit.model_order.split(",")))
        assert fit.n_params == sum(order.term_counts) + 1
        assert fit.n_used == len(long_sales[fit.store_id]) - 90 - 17
        log_likelihood = -fit.n_used * (np.log(2 * np.pi * fit.sigma2) + 1) / 2
        assert fit.log_likelihood == pytest.approx(log_likelihood)
        assert fit.aic == pytest.approx(2 * fit.n_params - 2 * log_likelihood)
        if fit.n_params == 1:
            sigma2, _ = brute_force.arima(long_sales[fit.store_id][:-90], order, [], 17)
            assert fit.sigma2 == pytest.approx(sigma2)


def test_sarima_forecast_uses_best_order_per_store(
    spark, awkward_dir, grid, long_sales, tmp_path
):
    forecasts_pdf = table(
        store_statistical.store_sarima_forecast(spark, awkward_dir, str(tmp_path)),
        "sale_date",
    )
    check_holdout(forecasts_pdf, long_sales)
    best_orders = grid[grid.is_best].set_index("store_id").model_order.to_dict()
    assert (
        forecasts_pdf.dropna().groupby("store_id").best_order.first().to_dict()
        == best_orders
    )
    assert (
        set(forecasts_pdf[forecasts_pdf.forecast.isna()].store_id)
        == ZERO_VARIANCE_STORES
    )
    assert OutputFolder(spark, str(tmp_path)).read("scores").count() == 2 * len(
        long_sales
    )


def test_sarimax_recovers_promotion_effect(spark, awkward_dir, long_sales, tmp_path):
    forecasts_pdf = table(
        store_statistical.store_sarimax_forecast(spark, awkward_dir, str(tmp_path)),
        "sale_date",
    )
    check_holdout(forecasts_pdf, long_sales)
    assert set(forecasts_pdf[forecasts_pdf.forecast.isna()].store_id) == {
        *ZERO_VARIANCE_STORES,
        PERIODIC_STORE,
    }
    gap_free_pdf = forecasts_pdf[forecasts_pdf.store_id == 8]
    assert mean_absolute_error(gap_free_pdf, "forecast") < 0.6 * mean_absolute_error(
        gap_free_pdf, "baseline"
    )

    parameters_pdf = table(
        OutputFolder(spark, str(tmp_path)).read("parameters").where("store_id = 8")
    )
    coefficients = parameters_pdf.set_index("term_name").coefficient
    assert len(coefficients) == 21
    assert coefficients.promo_sku_share == pytest.approx(4000 * 7.6 / 7, rel=0.2)
    assert coefficients[["humidity_pct", "dow_1", "dow_6"]].isna().all()

    top_pdf = table(
        store_statistical.store_sarimax_top_coefficients(spark, awkward_dir),
        "magnitude_rank",
    )
    assert top_pdf.groupby("store_id").size().max() == 15
    by_magnitude = coefficients.dropna().sort_values(key=abs, ascending=False)
    assert list(top_pdf[top_pdf.store_id == 8].term_name) == list(by_magnitude.index)
    assert list(top_pdf[top_pdf.store_id == 8].coefficient) == pytest.approx(
        list(by_magnitude)
    )


HOLDOUT_FORECASTS = [
    store_statistical.store_holt_winters_forecast,
    store_statistical.store_sarima_forecast,
    store_statistical.store_sarimax_forecast,
]


@pytest.mark.parametrize("query", HOLDOUT_FORECASTS)
def test_forecasts_ignore_holdout_sales_and_other_stores(
    spark, awkward_dir, tmp_path, query
):
    single_store_rows = [
        row | {"store_net_sales": 1.0} if row["sale_date"] >= day(N_DAYS - 90) else row
        for row in awkward_tables.build()["fact_store_daily"]
        if row["store_id"] == 8
    ]
    modified_dir = awkward_tables.write(
        tmp_path, {"fact_store_daily": single_store_rows}
    )
    original_pdf, modified_pdf = (
        table(query(spark, data_dir).where("store_id = 8").drop("actual", "baseline"))
        for data_dir in (awkward_dir, modified_dir)
    )
    assert_same_rows(modified_pdf, original_pdf)


@pytest.mark.parametrize("query", HOLDOUT_FORECASTS)
def test_forecasts_meet_accuracy_thresholds_for_most_sample_stores(
    spark, sample_dir, query
):
    store_groups = table(query(spark, sample_dir)).groupby("store_id")
    meets_thresholds = [
        store_pdf.actual.nunique() > 1
        and store_pdf.forecast.corr(store_pdf.actual) > 0.4
        and mean_absolute_error(store_pdf, "forecast")
        < 2 * mean_absolute_error(store_pdf, "baseline")
        for _, store_pdf in store_groups
    ]
    assert np.mean(meets_thresholds) > 0.75
