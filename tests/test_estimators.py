"""Tests for the per-series estimators against brute force and data with known parameters."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailcast.estimators import arima
from retailcast.estimators.arima import Order, fit_arima
from retailcast.estimators.lag_filters import BlockRecursiveFilter, is_invertible
from retailcast.estimators.least_squares import dickey_fuller, fit_ols
from retailcast.estimators.smoothing import holt_winters
from retailcast.estimators.trees import fit_boosted_trees
from retailcast.operators.sarima import SARIMAX_ORDER, ORDER_GRID
from retailcast.settings import Boosting
from tests import brute_force

ONE_WEEK = [1.0, 2, 3, 4, 5, 6, 9]

examples = settings(max_examples=60, deadline=None, derandomize=True, database=None)


def make_weekly_sales(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    seasonality = np.resize([0, -20, -10, 10, 60, 150, 80], n)
    return 1000 + seasonality + np.cumsum(rng.normal(0, 8, n)) + rng.normal(0, 25, n)


def make_ar1_series(n: int, phi: float, seed: int = 0) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=n)
    return np.array(
        list(itertools.accumulate(noise, lambda prev, shock: phi * prev + shock))
    )


def make_empty_regressors(n: int) -> np.ndarray:
    return np.empty((0, n))


@examples
@given(st.lists(st.floats(-1, 1), max_size=20), st.integers(0, 150))
def test_recursive_filter_inverts_lag_polynomial(coefficients, length):
    polynomial = np.r_[1, np.array(coefficients) / max(len(coefficients), 1)]
    inputs = np.random.default_rng(length).normal(size=length)
    outputs = BlockRecursiveFilter(polynomial[None]).solve(inputs[None, None])[0, 0]
    assert np.convolve(np.r_[outputs, 0], polynomial)[:length] == pytest.approx(
        inputs, abs=1e-9
    )


@pytest.mark.parametrize("degree", [1, 2, 3])
def test_invertibility_check_matches_polynomial_roots(degree):
    coefficients = np.random.default_rng(degree).uniform(-1.5, 1.5, (200, degree))
    expected = [np.abs(np.roots(np.r_[1, row])).max() < 1 for row in coefficients]
    assert list(is_invertible(coefficients)) == expected


@pytest.mark.parametrize("differencing", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_every_arima_order_matches_brute_force(differencing):
    sales = make_weekly_sales(200)
    orders = [
        order for order in ORDER_GRID if (order.d, order.seasonal_d) == differencing
    ]
    fits = fit_arima(sales, make_empty_regressors(230), orders, lead_in=17)
    for order, fit in zip(orders, fits, strict=True):
        sigma2, forecast = brute_force.arima(
            sales, order, fit.coefficients, 17, horizon=30
        )
        assert (fit.n_used, fit.sigma2) == (183, pytest.approx(sigma2))
        assert fit.path == pytest.approx(forecast, rel=1e-6, abs=1e-6)
    for (sub_order, sub_fit), (full_order, full_fit) in itertools.permutations(
        zip(orders, fits), 2
    ):
        if all(np.less_equal(sub_order.term_counts, full_order.term_counts)):
            assert full_fit.sigma2 <= sub_fit.sigma2 * (1 + 1e-12)


def test_arima_recovers_true_coefficients_at_a_local_minimum():
    order = Order(1, 0, 1, 0, 0, 1, 7)
    ma_polynomial = np.convolve([1, 0.4], [1, 0, 0, 0, 0, 0, 0, -0.5])
    series = np.convolve(make_ar1_series(3000, 0.6), ma_polynomial, "valid")
    (fit,) = fit_arima(series, make_empty_regressors(len(series)), [order], lead_in=1)
    assert fit.coefficients == pytest.approx([0.6, 0.4, -0.5], abs=0.05)
    assert fit.sigma2 == pytest.approx(1, abs=0.06)
    for perturbation in 0.01 * np.r_[np.eye(3), -np.eye(3)]:
        assert (
            brute_force.arima(series, order, fit.coefficients + perturbation, 1)[0]
            > fit.sigma2
        )


def test_arima_estimates_exogenous_effect_and_applies_it_to_forecasts():
    exog = np.random.default_rng(1).normal(size=2010)
    sales = 3 * exog[:2000] + make_ar1_series(2000, 0.6)
    order = Order(1, 0, 0, 0, 0, 0, 7)
    (fit,) = fit_arima(sales, exog[None], [order], lead_in=1)
    phi, beta = fit.coefficients
    assert (phi, beta) == pytest.approx((0.6, 3), abs=0.05)
    sigma2, forecast = brute_force.arima(
        sales - beta * exog[:2000], order, [phi], 1, 10
    )
    assert fit.sigma2 == pytest.approx(sigma2)
    assert fit.path == pytest.approx(forecast + beta * exog[2000:])


def test_differenced_out_and_collinear_regressors_are_not_estimated():
    exog = np.random.default_rng(2).normal(size=310)
    is_saturday = np.arange(310) % 7 == 5
    regressors = np.array([is_saturday, exog, 2 * exog, np.zeros(310)])
    sales = make_weekly_sales(300) + 40 * exog[:300]
    (fit,) = fit_arima(sales, regressors, [SARIMAX_ORDER], SARIMAX_ORDER.lead_in)
    assert fit.coefficients[6:] == [None, pytest.approx(40, abs=5), None, None]


@pytest.mark.parametrize(
    "sales",
    [np.full(100, 7.7), np.resize(ONE_WEEK, 100), make_weekly_sales(20), np.empty(0)]
    + [np.r_[make_weekly_sales(99), np.inf]],
    ids=["constant", "perfectly periodic", "short", "empty", "infinite"],
)
def test_arima_returns_none_for_degenerate_series(sales):
    assert fit_arima(
        sales, make_empty_regressors(len(sales) + 5), [SARIMAX_ORDER], 16
    ) == [None]


@pytest.mark.parametrize("n, seed", [(60, 1), (61, 2), (365, 3), (1000, 4)])
def test_holt_winters_matches_brute_force_and_is_no_worse_than_grid_search(n, seed):
    sales = make_weekly_sales(n, seed) + seed * np.arange(n)
    fit = holt_winters(sales, period=7, horizon=20)
    sse, forecast = brute_force.holt_winters(sales, *fit[:3], horizon=20)
    assert fit.path == pytest.approx(forecast)
    assert all(0 <= param <= 1 for param in fit[:3])
    for smoothing_params in itertools.product((0, 0.1, 0.3), repeat=3):
        assert sse <= brute_force.holt_winters(sales, *smoothing_params)[0] * (1 + 1e-9)


def test_holt_winters_extrapolates_a_constant_series():
    assert holt_winters(np.full(70, 5.5), 7, 10).path == pytest.approx([5.5] * 10)


@pytest.mark.parametrize(
    "series",
    [
        make_weekly_sales(30),
        make_weekly_sales(31),
        make_weekly_sales(400),
        make_ar1_series(250, 0.5),
    ]
    + [make_ar1_series(250, 1.0), np.diff(make_weekly_sales(200))],
)
def test_dickey_fuller_matches_brute_force_and_is_scale_invariant(series):
    expected = pytest.approx(brute_force.dickey_fuller(series), rel=1e-7)
    assert dickey_fuller(series) == expected
    assert dickey_fuller(1e9 * series) == expected


@pytest.mark.parametrize(
    "series",
    [
        make_weekly_sales(29),
        np.full(90, 0.1),
        0.1 * np.arange(90),
        np.resize(ONE_WEEK, 90),
    ],
    ids=["short", "constant", "straight line", "perfectly periodic"],
)
def test_dickey_fuller_returns_none_for_degenerate_series(series):
    assert dickey_fuller(series) is None


def test_ols_skips_constants_and_returns_none_for_collinear_regressors():
    x1, x2 = np.random.default_rng(0).normal(size=(2, 80))
    target = 5 + 2 * x1 - 3 * x2
    fit = fit_ols(np.column_stack([1e6 * x1, np.full(80, 0.1), x2]), target)
    assert fit.coefficients == pytest.approx([5, 2e-6, None, -3])
    assert fit.r_squared == pytest.approx(1)
    assert fit_ols(np.column_stack([x1, x2, 1 - x1 - x2]), target) == ([None] * 4, None)


@pytest.mark.parametrize("depth", [1, 3])
def test_boosting_matches_exhaustive_split_search(depth):
    rng = np.random.default_rng(depth)
    features = np.column_stack(
        [rng.normal(size=70), rng.integers(0, 4, 70), np.ones(70)]
    )
    target = np.sin(2 * features[:, 0]) * features[:, 1] + rng.normal(0, 0.1, 70)
    trees = fit_boosted_trees(
        features.T.copy(), target, Boosting(n_rounds=8, max_depth=depth)
    )
    predictions = sum(tree.predict(features.T) for tree in trees)
    assert predictions == pytest.approx(
        brute_force.boosted_fit(features, target, 8, depth)
    )


@pytest.mark.parametrize("target", [[4.2], [4.2] * 20])
def test_boosting_predicts_a_constant_target(target):
    features, target = np.arange(float(len(target)))[None], np.array(target)
    predictions = sum(
        tree.predict(features)
        for tree in fit_boosted_trees(features, target, Boosting())
    )
    assert predictions == pytest.approx(target)


def test_arima_reports_non_convergence_at_max_iterations(monkeypatch):
    def fit():
        return fit_arima(
            make_weekly_sales(400), np.empty((0, 407)), [SARIMAX_ORDER], 17
        )[0]

    assert fit().converged
    monkeypatch.setattr(arima, "_MAX_ITERATIONS", 2)
    assert not fit().converged
