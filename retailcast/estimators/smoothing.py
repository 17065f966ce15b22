"""Additive Holt-Winters exponential smoothing for a single time series."""

import itertools
from typing import NamedTuple

import numpy as np

from retailcast.estimators.lag_filters import BlockRecursiveFilter

_COARSE_GRID = np.array(list(itertools.product((0.0, 0.1, 0.3, 0.7), repeat=3)))
_NEIGHBOUR_OFFSETS = np.array(list(itertools.product((0.0, -1.0, 1.0), repeat=3)))
_FIRST_STEP, _LAST_STEP = 0.1, 0.001


class HoltWintersFit(NamedTuple):
    """Fitted smoothing weights and the forecast for each step of the horizon."""

    alpha: float
    beta: float
    gamma: float
    path: np.ndarray


def _one_step_errors(
    values: np.ndarray, weights: np.ndarray, period: int
) -> np.ndarray:
    """Compute one-step-ahead errors after the first period for each (alpha, beta, gamma) row.

    The smoother is a moving-average model of the series differenced at lags 1 and ``period``
    (Hyndman et al., 2008, chapter 11), so a single recursive filter yields its errors.
    """
    alpha, beta, gamma = weights.T
    polynomials = np.zeros((len(weights), period + 2))
    polynomials[:, 0] = 1
    polynomials[:, 1:-1] = (alpha * beta)[:, None]
    polynomials[:, 1] += alpha - 1
    polynomials[:, period] += gamma - 1
    polynomials[:, -1] = 1 - alpha - gamma
    differenced = np.diff(values[period:] - values[:-period], prepend=0.0)
    inputs = np.broadcast_to(differenced, (len(weights), 1, len(differenced)))
    return BlockRecursiveFilter(polynomials).solve(inputs)[:, 0]


def _select_best_weights(
    values: np.ndarray, candidates: np.ndarray, period: int
) -> tuple[np.ndarray, float]:
    with np.errstate(over="ignore", invalid="ignore"):
        errors = _one_step_errors(values, candidates, period)
        sse = np.nan_to_num(np.vecdot(errors, errors), nan=np.inf)
    return candidates[sse.argmin()], sse.min()


def holt_winters(
    values: np.ndarray, period: int, horizon: int
) -> HoltWintersFit | None:
    """Fit the weights by minimising squared one-step error, then forecast ``horizon`` steps.

    The first period initialises the level and seasonal terms, and the trend starts at 0. A pattern
    search refines the best point of a coarse grid. Returns None if the series is no longer than
    one period or contains non-finite values.
    """
    if len(values) <= period or not np.isfinite(values).all():
        return None
    weights, best_sse = _select_best_weights(values, _COARSE_GRID, period)
    step = _FIRST_STEP
    while step >= _LAST_STEP:
        candidate, sse = _select_best_weights(
            values, np.clip(weights + step * _NEIGHBOUR_OFFSETS, 0, 1), period
        )
        if sse < best_sse * (1 - 1e-9):
            weights, best_sse = candidate, sse
        else:
            step /= 2

    # Each state is its initial value plus a weighted sum of past errors.
    alpha, beta, gamma = weights
    errors = _one_step_errors(values, weights[None], period)[0]
    trends = alpha * beta * np.cumsum(errors)
    level_change = alpha * errors.sum() + trends[:-1].sum()
    seasonal_changes = gamma * np.bincount(
        np.arange(len(errors)) % period, errors, period
    )
    seasonal_levels = values[:period] + level_change + seasonal_changes
    steps = np.arange(horizon)
    forecast = (
        seasonal_levels[(len(values) + steps) % period] + (steps + 1) * trends[-1]
    )
    return HoltWintersFit(alpha, beta, gamma, forecast)
