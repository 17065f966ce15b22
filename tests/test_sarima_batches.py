"""Test that batched SARIMA fitting is vectorized across series and keeps each fit independent."""

import tracemalloc

import numpy as np
import pytest
from pyspark import SparkContext

from retailcast.columns import STORE_KEYS
from retailcast.estimators import arima
from retailcast.operators import per_series, sarima
from retailcast.operators.sarima import ORDER_GRID, SARIMAX_ORDER
from retailcast.plans import store_statistical
from retailcast.settings import HOLDOUT
from tests import brute_force
from tests.support import day, table
from tests.test_estimators import make_empty_regressors, make_weekly_sales

LEAD_IN = 17


def make_ragged_series(n_series: int) -> list[tuple[np.ndarray, np.ndarray]]:
    lengths = np.random.default_rng(0).integers(60, 200, n_series)
    return [
        (make_weekly_sales(n, k), make_empty_regressors(n + 5 + k % 3))
        for k, n in enumerate(lengths)
    ]


def make_split_df(spark, series):
    rows = [
        (store, day(t), float(sales[t]) if t < len(sales) else 0.0, t >= len(sales))
        for store, (sales, regressors) in enumerate(series)
        for t in reversed(range(regressors.shape[1]))
    ]
    schema = "store_id bigint, sale_date date, net_sales double, is_test boolean"
    return spark.createDataFrame(rows, schema)


def assert_same_fit(actual, expected):
    assert (actual.n_used, actual.converged) == (expected.n_used, expected.converged)
    assert actual.sigma2 == pytest.approx(expected.sigma2, rel=1e-9)
    assert list(actual.path) == pytest.approx(list(expected.path))


def test_batched_fits_match_individual_fits_for_ragged_series(monkeypatch):
    monkeypatch.setattr(arima, "_CHUNK_VALUES", 10_000)
    series = make_ragged_series(24)
    invalid_series = [
        np.full(100, 7.7),
        make_weekly_sales(10),
        np.r_[make_weekly_sales(99), np.inf],
    ]
    batch = [
        (sales, make_empty_regressors(len(sales) + 5)) for sales in invalid_series
    ] + series
    batched_fits = arima.fit_arimas(batch, ORDER_GRID, LEAD_IN)
    assert batched_fits[:3] == [[None] * len(ORDER_GRID)] * 3
    for (sales, regressors), fits in zip(series[::6], batched_fits[3::6], strict=True):
        individual_fits = arima.fit_arima(sales, regressors, ORDER_GRID, LEAD_IN)
        for order, fit, expected in zip(ORDER_GRID, fits, individual_fits, strict=True):
            assert_same_fit(fit, expected)
            sigma2, _ = brute_force.arima(sales, order, fit.coefficients, LEAD_IN)
            assert fit.sigma2 == pytest.approx(sigma2)


def test_each_series_in_batch_uses_its_own_regressors():
    driver = np.random.default_rng(2).normal(size=210)
    unused = np.zeros(210)
    series = [
        (make_weekly_sales(200) + 40 * driver[:200], np.array([driver, unused])),
        (make_weekly_sales(150) - 40 * driver[:150], np.array([unused, driver])),
    ]
    (first,), (second,) = arima.fit_arimas(series, [SARIMAX_ORDER], LEAD_IN)
    assert first.coefficients[6:] == [pytest.approx(40, abs=8), None]
    assert second.coefficients[6:] == [None, pytest.approx(-40, abs=8)]
    for pair, fit in zip(series, (first, second)):
        assert_same_fit(fit, *arima.fit_arima(*pair, [SARIMAX_ORDER], LEAD_IN))


def test_batch_iteration_count_matches_slowest_series(monkeypatch):
    calls, solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or solve(*args)
    )

    def count_iterations(series) -> int:
        calls.clear()
        arima.fit_arimas(series, [SARIMAX_ORDER], LEAD_IN)
        return len(calls)

    series = make_ragged_series(8)
    assert count_iterations(series) == max(count_iterations([pair]) for pair in series)


def make_random_error_model(
    n_series: int, term_counts: tuple[int, int, int, int], period: int = 7
):
    """Return an objective over random ragged series, the series indices and their parameters."""
    rng = np.random.default_rng(3)
    columns = rng.normal(size=(n_series, 1, LEAD_IN + 400))
    n_used = np.sort(rng.integers(2, 400, n_series))
    model = arima._SquaredErrorObjective(
        columns, columns[:, 0].T.copy(), n_used, LEAD_IN, term_counts, period
    )
    return (
        model,
        np.arange(n_series),
        rng.uniform(-0.3, 0.3, (n_series, sum(term_counts))),
    )


@pytest.mark.parametrize("stretch_values", [1, 100_000])
@pytest.mark.parametrize("period", [1, 7])
def test_chunked_gram_matrix_matches_full_computation(
    monkeypatch, stretch_values, period
):
    monkeypatch.setattr(arima, "_STRETCH_VALUES", stretch_values, raising=False)
    for term_counts in {order.term_counts for order in ORDER_GRID} | {(3, 2, 3, 2)}:
        model, series_indices, parameters = make_random_error_model(
            67, term_counts, period
        )
        errors = model.errors(series_indices, parameters, slopes=True)
        actual = model.running_products(series_indices, parameters)
        np.testing.assert_allclose(actual, errors @ errors.mT, rtol=1e-10, atol=1e-10)


def test_full_batch_peak_memory_is_under_10_mb():
    model, series_indices, parameters = make_random_error_model(
        4 * per_series.SERIES_PER_BATCH, (2, 1, 2, 1)
    )
    tracemalloc.start()
    try:
        model.products(series_indices, parameters)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10_000_000


def test_batches_respect_size_limit_and_cover_all_series(spark, monkeypatch):
    monkeypatch.setattr(per_series, "task_count", lambda spark: 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    df = spark.range(33).selectExpr(
        "id % 11 AS store_id",
        "date_sub(DATE '2024-01-01', int(id)) AS sale_date",
        "id AS units",
    )

    def describe_batch(batch):
        return [
            [{"size": len(batch), "units": arrays["units"].tolist()}]
            for arrays in batch
        ]

    schema = "size int, units array<bigint>"
    rows = per_series.fit_in_batches(
        df, STORE_KEYS, ["units"], describe_batch, schema, 4
    ).collect()
    assert sorted(row.size for row in rows) == [3] * 3 + [4] * 8
    assert {row.store_id: row.units for row in rows} == {
        n: [n + 22, n + 11, n] for n in range(11)
    }


def test_fit_orders_returns_one_fit_per_store_and_order(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    series = make_ragged_series(5)
    rows = sarima.fit_orders(make_split_df(spark, series), STORE_KEYS).collect()
    fits_by_key = {(row.store_id, row.model_order): row for row in rows}
    assert len(rows) == len(series) * len(ORDER_GRID)
    for store, fits in enumerate(arima.fit_arimas(series, ORDER_GRID, LEAD_IN)):
        for order, fit in zip(ORDER_GRID, fits, strict=True):
            assert_same_fit(fits_by_key[store, order.label], fit)


def test_store_forecasts_use_single_batched_grid_search(
    spark, awkward_dir, monkeypatch
):
    def fake_fit_arimas(series, orders, lead_in):
        fit = arima.ArimaFit(
            1, 1.0, [], np.full(HOLDOUT, len(series) * len(orders), float), True
        )
        return [[fit] * len(orders)] * len(series)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(sarima, "fit_arimas", fake_fit_arimas)
    forecast_pdf = table(store_statistical.store_sarima_forecast(spark, awkward_dir))
    assert forecast_pdf.store_id.nunique() > 1
    assert set(forecast_pdf.forecast) == {
        forecast_pdf.store_id.nunique() * len(ORDER_GRID)
    }
