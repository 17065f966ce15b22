"""Naive reference implementations used to verify the optimized estimators."""

import math

import numpy as np


def dickey_fuller(x: np.ndarray) -> tuple[float, int, int]:
    """Return the ADF statistic, lag order and sample size, fitting each lag order separately."""
    n, diffs = len(x), np.diff(x)

    def fit_ols(n_lags: int, start: int) -> tuple[float, float]:
        design = np.array(
            [[1, x[t], *diffs[t - n_lags : t]] for t in range(start, n - 1)]
        )
        design_pinv = np.linalg.pinv(design)
        coefficients = design_pinv @ diffs[start:]
        sse = ((diffs[start:] - design @ coefficients) ** 2).sum()
        n_obs, n_params = design.shape
        std_error = math.sqrt(
            sse / (n_obs - n_params) * (design_pinv[1] @ design_pinv[1])
        )
        return n_obs * math.log(sse / n_obs) + 2 * n_params, coefficients[1] / std_error

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best_lag = min(range(max_lag + 1), key=lambda n_lags: fit_ols(n_lags, max_lag)[0])
    return fit_ols(best_lag, best_lag)[1], best_lag, n - best_lag - 1


def holt_winters(values, alpha, beta, gamma, horizon=0) -> tuple[float, list[float]]:
    """Return the one-step SSE and the forecasts, using the standard additive recursion."""
    level, trend, sse = sum(values[:7]) / 7, 0.0, 0.0
    season = [value - level for value in values[:7]]
    for t in range(7, len(values)):
        error = values[t] - level - trend - season[t % 7]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        season[t % 7] += gamma * error
        sse += error * error
    steps = range(1, horizon + 1)
    return sse, [level + h * trend + season[(len(values) + h - 1) % 7] for h in steps]


def arima(
    values, order, coefficients, burn_in: int, horizon: int = 0
) -> tuple[float, np.ndarray]:
    """Return the MSE from row ``burn_in`` onward and the forecasts, computed one step at a time."""
    coef_iter = iter(coefficients)

    def build_lag_polynomial(weights: list[float], lag: int) -> np.ndarray:
        polynomial = np.zeros(len(weights) * lag + 1)
        polynomial[::lag] = [1, *weights]
        return polynomial

    arma_specs = ((-1, order.p, order.seasonal_p), (1, order.q, order.seasonal_q))
    ar, ma = (
        np.convolve(
            build_lag_polynomial(
                [sign * next(coef_iter) for _ in range(n_nonseasonal)], 1
            ),
            build_lag_polynomial(
                [sign * next(coef_iter) for _ in range(n_seasonal)], order.period
            ),
        )
        for sign, n_nonseasonal, n_seasonal in arma_specs
    )
    for lag in [1] * order.d + [order.period] * order.seasonal_d:
        ar = np.convolve(ar, build_lag_polynomial([-1], lag))

    n = len(values)
    series = np.r_[values, np.zeros(horizon)]
    errors = np.zeros(n + horizon)
    for t in range(burn_in, n + horizon):
        prediction = sum(ma[k] * errors[t - k] for k in range(1, min(len(ma), t + 1)))
        prediction -= sum(ar[k] * series[t - k] for k in range(1, len(ar)))
        if t < n:
            errors[t] = series[t] - prediction
        else:
            series[t] = prediction
    return (errors[burn_in:n] ** 2).mean(), series[n:]


def tree(features: np.ndarray, target: np.ndarray, depth: int):
    """Fit a regression tree by exhaustive split search and return a per-row predict function."""
    splits = [
        (
            target[left].var() * left.sum() + target[~left].var() * (~left).sum(),
            index,
            threshold,
        )
        for index, values in enumerate(features.T if depth else [])
        for threshold in np.convolve(np.unique(values), [0.5, 0.5])[1:-1]
        for left in [values <= threshold]
    ]
    if not splits:
        return lambda row: target.mean()
    _, index, threshold = min(splits)
    left = features[:, index] <= threshold
    left_tree, right_tree = (
        tree(features[mask], target[mask], depth - 1) for mask in (left, ~left)
    )
    return lambda row: left_tree(row) if row[index] <= threshold else right_tree(row)


def boosted_fit(
    features: np.ndarray, target: np.ndarray, n_rounds: int, depth: int
) -> np.ndarray:
    """Return the fitted values from gradient boosting with a learning rate of 0.1."""
    fitted = np.full(len(target), target.mean())
    for _ in range(n_rounds):
        predict = tree(features, target - fitted, depth)
        fitted = fitted + 0.1 * np.array([predict(row) for row in features])
    return fitted
