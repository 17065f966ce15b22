"""Ordinary least squares and the augmented Dickey-Fuller test for a single series."""

import math
from typing import NamedTuple

import numpy as np

# Variation below this fraction of a column's magnitude is treated as rounding error.
TOLERANCE = 1e-10
MIN_ADF_VALUES = 30


class LinearFit(NamedTuple):
    """An OLS fit. ``coefficients`` holds the intercept, then the slopes; None if unidentified."""

    coefficients: list[float | None]
    r_squared: float | None


class DickeyFullerResult(NamedTuple):
    """The ADF statistic and the number of lagged differences and observations used."""

    adf_stat: float
    used_lags: int
    n_obs: int


def has_variance(values: np.ndarray) -> np.ndarray:
    """Check whether each column is finite and non-constant."""
    with np.errstate(invalid="ignore", over="ignore"):
        std = values.std(axis=0)
    return np.isfinite(std) & (std > TOLERANCE * np.abs(values).max(axis=0))


def standardise(values: np.ndarray) -> np.ndarray:
    """Scale each column to zero mean and unit standard deviation."""
    return (values - values.mean(axis=0)) / values.std(axis=0)


def fit_ols(regressors: np.ndarray, target: np.ndarray) -> LinearFit:
    """Regress ``target`` on an intercept and the non-constant ``regressors``."""
    coefficients = [None] * (regressors.shape[1] + 1)
    used_columns = np.flatnonzero(has_variance(regressors))
    design = standardise(regressors[:, used_columns])
    centred = target - target.mean()
    weights, _, rank, _ = np.linalg.lstsq(design, centred, rcond=TOLERANCE)
    if rank < len(used_columns):
        return LinearFit(coefficients, None)
    slopes = weights / regressors[:, used_columns].std(axis=0)
    coefficients[0] = target.mean() - slopes @ regressors[:, used_columns].mean(axis=0)
    for column, slope in zip(used_columns, slopes):
        coefficients[column + 1] = slope
    residuals = centred - design @ weights
    r_squared = (
        1 - (residuals @ residuals) / (centred @ centred)
        if has_variance(target)
        else None
    )
    return LinearFit(coefficients, r_squared)


def _adf_r_factor(levels: np.ndarray, n_lags: int) -> np.ndarray:
    """Return R from the QR factorisation of [constant, lagged level, lagged diffs, diff]."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(levels), n_lags + 1)[
        :, ::-1
    ]
    lagged_levels = levels[n_lags:-1]
    columns = [np.ones_like(lagged_levels), lagged_levels, diffs[:, 1:], diffs[:, 0]]
    return np.linalg.qr(np.column_stack(columns), mode="r")


def dickey_fuller(values: np.ndarray) -> DickeyFullerResult | None:
    """Return the augmented Dickey-Fuller statistic, or None if the regression is degenerate."""
    n = len(values)
    if n < MIN_ADF_VALUES or not has_variance(values):
        return None
    levels = standardise(values)
    tol = TOLERANCE * n

    # Schwert's (1989) rule sets the maximum lag. The candidate models are nested, so one QR
    # factorisation gives the residual sum of squares for all of them.
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    r_factor = _adf_r_factor(levels, max_lags)
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    aic = (n - max_lags - 1) * np.log(np.maximum(rss, tol**2))
    aic += 2 * np.arange(max_lags + 1)
    is_singular = np.logical_or.accumulate(np.abs(np.diag(r_factor)) < tol)[1:-1]
    used_lags = int(np.argmin(np.where(is_singular, np.inf, aic)))

    r_factor = _adf_r_factor(levels, used_lags)
    if np.abs(np.diag(r_factor)).min() < tol:
        return None
    n_obs = n - used_lags - 1
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - used_lags - 2)
    statistic = (
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return DickeyFullerResult(float(statistic), used_lags, n_obs)
