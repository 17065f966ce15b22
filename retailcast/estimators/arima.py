"""Seasonal ARIMA with optional regressors, estimated by conditional least squares.

The model is ``y = X b + u`` with ``ar(B) sar(B^s) (1 - B)^d (1 - B^s)^D u = ma(B) sma(B^s) e``
(Box and Jenkins, 1970). Conditional on the initial observations, minimising the sum of squared
``e`` maximises the Gaussian likelihood. Stationarity is not enforced. The MA part is constrained
to its invertible form, which every such model has and which ensures ``e`` are the innovations.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from retailcast.estimators.lag_filters import (
    BLOCK_SIZE,
    CACHE_LINE_VALUES,
    BlockRecursiveFilter,
    StreamingDelay,
    StreamingRecursiveFilter,
    aligned_zeros,
    apply_lag_factor,
    is_invertible,
    lag_matrix,
)
from retailcast.estimators.least_squares import TOLERANCE, has_variance

_MAX_ITERATIONS = 200
# A fit has converged once a step improves the log-likelihood by less than this.
_MIN_IMPROVEMENT = 1e-5
# Approximate number of residual and derivative values per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 200_000
# With at least this many series, vectorising each time step across series beats block filtering.
_MANY_SERIES_THRESHOLD = 64
# Approximate residual and derivative values per time chunk; more series means shorter chunks.
_STRETCH_VALUES = 100_000
# NumPy copies the rows of a strided array into a buffer unless they exceed the buffer size.
_BUFFER_VALUES = 64


class Order(NamedTuple):
    """Non-seasonal and seasonal autoregressive, differencing and moving-average orders."""

    p: int
    d: int
    q: int
    seasonal_p: int
    seasonal_d: int
    seasonal_q: int
    period: int

    @property
    def label(self) -> str:
        """The order as a string, such as ``2,0,2,1,1,1,7``."""
        return ",".join(map(str, self))

    @property
    def term_counts(self) -> tuple[int, int, int, int]:
        """The number of coefficients in the factors ar, sar, ma and sma."""
        return self.p, self.seasonal_p, self.q, self.seasonal_q

    @property
    def term_names(self) -> list[str]:
        """The ar, sar, ma and sma coefficient names, each suffixed with its lag."""
        factors = zip(("ar", "seasonal_ar", "ma", "seasonal_ma"), (1, self.period) * 2)
        return [
            f"{factor}_{lag_step * k}"
            for (factor, lag_step), count in zip(factors, self.term_counts)
            for k in range(1, count + 1)
        ]

    @property
    def differencing(self) -> np.ndarray:
        """The combined non-seasonal and seasonal differencing polynomial."""
        lags = [1] * self.d + [self.period] * self.seasonal_d
        return reduce(
            np.convolve, (np.r_[1, np.zeros(lag - 1), -1] for lag in lags), np.ones(1)
        )

    @property
    def lead_in(self) -> int:
        """The number of rows consumed by differencing and AR lags before the first residual."""
        return self.p + self.d + (self.seasonal_p + self.seasonal_d) * self.period


class ArimaFit(NamedTuple):
    """A fitted model. ``coefficients`` are ordered by ``Order.term_names``, then the regressors.

    ``converged`` is False if the optimiser reached the iteration limit before converging.
    """

    n_used: int
    sigma2: float
    coefficients: list[float | None]
    path: np.ndarray
    converged: bool


def _find_independent_rows(rows: np.ndarray, tolerances: np.ndarray) -> list[int]:
    """Return the indices of rows linearly independent of earlier rows, given ``tolerances``."""
    indices, basis = [], np.empty((0, rows.shape[1]))
    for index, row in enumerate(rows):
        residual = row - (basis @ row) @ basis
        if (norm := np.linalg.norm(residual)) > tolerances[index]:
            indices.append(index)
            basis = np.vstack([basis, residual / norm])
    return indices


def _forecast_arma(
    history: np.ndarray,
    shocks: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    horizon: int,
) -> np.ndarray:
    """Forecast ``ar(B) history = ma(B) shocks`` for each candidate, with future shocks set to 0."""

    def compute_carryover(polynomial: np.ndarray, values: np.ndarray) -> np.ndarray:
        n_terms = polynomial.shape[-1]
        recent = values[:, -n_terms:]
        return polynomial @ lag_matrix(recent, n_terms, horizon)[..., recent.shape[1] :]

    return BlockRecursiveFilter(ar[:, 0]).solve(
        compute_carryover(ma, shocks) - compute_carryover(ar, history)
    )[:, 0]


class _Differenced(NamedTuple):
    """A series and its regressors with one differencing polynomial applied.

    ``columns`` holds the differenced values, scaled to about 1 to keep the optimisation well
    conditioned. Regressors not listed in ``used`` are set to 0.
    """

    values: np.ndarray
    regressors: np.ndarray
    differencing: np.ndarray
    columns: np.ndarray
    scales: np.ndarray
    used: list[int]

    @classmethod
    def of(
        cls,
        values: np.ndarray,
        regressors: np.ndarray,
        differencing: np.ndarray,
        lead_in: int,
    ) -> "_Differenced":
        levels = np.vstack([values, regressors[:, : len(values)]])
        degree = len(differencing) - 1
        diffs = differencing @ lag_matrix(levels, degree + 1)
        tolerances = TOLERANCE * np.linalg.norm(levels[1:], axis=1)
        used = _find_independent_rows(diffs[1:, lead_in:], tolerances)
        indices = [0, *(index + 1 for index in used)]
        columns = np.zeros(diffs.shape)
        scales = np.ones(len(diffs))
        scales[indices] = values.std(), *np.abs(diffs[indices[1:], degree:]).max(axis=1)
        columns[indices, degree:] = diffs[indices, degree:] / scales[indices, None]
        return cls(values, regressors, differencing, columns, scales, used)


def _padded_length(n_rows: int) -> int:
    """Round up to a multiple of ``BLOCK_SIZE`` to avoid a copy in ``BlockRecursiveFilter``."""
    return n_rows + -n_rows % BLOCK_SIZE


def _compute_ar_residuals(
    coefficients: np.ndarray,
    lag_step: int,
    values: np.ndarray,
    out: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Write the residuals of an AR factor for the last ``len(out)`` days to ``out``."""
    n_days = len(out)
    residuals = values[-n_days:]
    lag_term = scratch[:n_days]
    for k, coefficient in enumerate(coefficients.T, start=1):
        np.multiply(coefficient, values[: -k * lag_step][-n_days:], out=lag_term)
        residuals = np.subtract(residuals, lag_term, out=out)
    if not coefficients.size:
        out[:] = residuals


def _accumulate_gram(
    gram: np.ndarray, rows: np.ndarray, n_remaining: np.ndarray
) -> None:
    """Add a time chunk to the upper triangle of ``gram``, masking days past ``n_remaining``."""
    first_active, first_full = n_remaining.searchsorted([1, len(rows)])
    if first_active < first_full:
        is_padding = (
            np.arange(len(rows))[:, None, None] >= n_remaining[first_active:first_full]
        )
        np.copyto(rows[..., first_active:first_full], 0.0, where=is_padding)
    rows = rows[..., first_active:]
    gram = gram[..., first_active:]
    for k in range(len(gram)):
        gram[k, k:] += np.einsum("ts,trs->rs", rows[:, k], rows[:, k:])


class _SquaredErrorObjective(NamedTuple):
    """Least-squares objective for a batch of differenced series, each with its own parameters.

    A parameter row holds ``counts`` coefficients for ar, sar, ma and sma, then the regression
    coefficients. ``columns`` stacks the series, shortest first, and ``by_day`` holds their values
    in time-major order. Residuals cover the ``n_used`` rows starting at ``lead_in``. Methods take
    the ascending ``indices`` of the series to evaluate, and one parameter row for each.
    """

    columns: np.ndarray
    by_day: np.ndarray
    n_used: np.ndarray
    lead_in: int
    counts: tuple[int, int, int, int]
    period: int

    def split(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split ``parameters`` into ar, sar, ma, sma and regression coefficients."""
        offsets = [0, *accumulate(self.counts), None]
        return [parameters[:, start:end] for start, end in pairwise(offsets)]

    def filtered(
        self, nonseasonal: np.ndarray, seasonal: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Apply a non-seasonal and a seasonal lag factor to ``values``."""
        return apply_lag_factor(
            nonseasonal, 1, apply_lag_factor(seasonal, self.period, values)
        )

    def polynomial(self, nonseasonal: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
        """Return the product of a non-seasonal and a seasonal lag factor."""
        impulse = np.zeros(
            (
                len(nonseasonal),
                1,
                1 + nonseasonal.shape[1] + seasonal.shape[1] * self.period,
            )
        )
        impulse[..., 0] = 1
        return self.filtered(nonseasonal, seasonal, impulse)

    def by_coefficient(
        self,
        nonseasonal: np.ndarray,
        seasonal: np.ndarray,
        values: np.ndarray,
        start: int,
    ) -> Iterator[np.ndarray]:
        """Yield the partial derivative of ``filtered`` for each coefficient, from row ``start``."""
        factors = (nonseasonal, 1), (seasonal, self.period)
        for (coefs, lag_step), other_factor in zip(factors, reversed(factors)):
            if coefs.size:
                partially_filtered = apply_lag_factor(*other_factor, values)
                for lag in range(lag_step, lag_step * coefs.shape[1] + 1, lag_step):
                    yield partially_filtered[..., start - lag : -lag]

    def errors(
        self, indices: np.ndarray, parameters: np.ndarray, slopes: bool
    ) -> np.ndarray:
        """Return each series' residuals, plus their negative Jacobian if ``slopes`` is True."""
        ar, sar, ma, sma, beta = self.split(parameters)
        n_used, start = self.n_used[indices], self.lead_in
        min_length = n_used.min()
        padded_length = _padded_length(n_used.max())
        columns = self.columns[indices, :, : start + padded_length]
        if beta.size:
            columns[:, :1] -= beta[:, None] @ columns[:, 1:]
        rows = self.filtered(-ar, -sar, columns)[..., start:]
        ar_derivatives = self.by_coefficient(-ar, -sar, columns[:, :1], start)
        rows = (
            np.hstack([rows[:, :1], *ar_derivatives, rows[:, 1:]])
            if slopes
            else rows[:, :1]
        )
        if ma.size or sma.size:
            ma_inverse = BlockRecursiveFilter(self.polynomial(ma, sma)[:, 0])
            rows = ma_inverse.solve(rows)
            if slopes:
                refiltered = np.zeros(
                    (len(indices), 1, ma_inverse.degree + padded_length)
                )
                refiltered[..., ma_inverse.degree :] = ma_inverse.solve(rows[:, :1])
                ma_derivatives = self.by_coefficient(
                    ma, sma, refiltered, ma_inverse.degree
                )
                ma_offset = 1 + sum(self.counts[:2])
                rows = np.hstack(
                    [rows[:, :ma_offset], *ma_derivatives, rows[:, ma_offset:]]
                )
        is_padding = np.arange(min_length, padded_length) >= n_used[:, None, None]
        np.copyto(rows[..., min_length:], 0.0, where=is_padding)
        return rows

    def products(self, indices: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of each series' residuals and their negative Jacobian."""
        if len(indices) >= _MANY_SERIES_THRESHOLD and self.columns.shape[1] == 1:
            return self.running_products(indices, parameters)
        n_rows = 1 + parameters.shape[1]
        gram = np.empty((len(indices), n_rows, n_rows))
        chunk_size = max(1, _CHUNK_VALUES // (n_rows * self.columns.shape[-1]))
        for offset in range(0, len(indices), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            rows = self.errors(indices[chunk], parameters[chunk], slopes=True)
            for k in range(n_rows):
                gram[chunk, k, k:] = gram[chunk, k:, k] = np.vecdot(
                    rows[:, k, None], rows[:, k:]
                )
        return gram

    def running_products(
        self, indices: np.ndarray, parameters: np.ndarray
    ) -> np.ndarray:
        """Accumulate ``products`` over time chunks, for many series without regressors."""
        n_requested = len(indices)
        # Pad to a whole number of cache lines by repeating the last series.
        padded = np.minimum(
            np.arange(n_requested + -n_requested % CACHE_LINE_VALUES), n_requested - 1
        )
        indices = indices[padded]
        parameters = np.asfortranarray(parameters[padded])
        ar, sar, ma, sma, _ = self.split(parameters)
        n_series = len(indices)
        n_rows = 1 + parameters.shape[1]
        n_used = self.n_used[indices]
        period = self.period
        max_ar_lag = ar.shape[1] + sar.shape[1] * self.period
        n_days = min(_STRETCH_VALUES // ((n_rows + 1) * n_series), n_used[-1] // 8)
        n_days = max(n_days, 1, ma.shape[1], sma.shape[1] * period)
        n_days += -n_days % period
        rows, ma_offset = aligned_zeros(n_days, n_rows, n_series), 1 + sum(
            self.counts[:2]
        )
        factors = [
            (coefs, lag_step)
            for coefs, lag_step in ((ma, 1), (sma, period))
            if coefs.size
        ]
        filters = [
            StreamingRecursiveFilter(*factor, rows[:, :ma_offset])
            for factor in reversed(factors)
        ]
        # An MA factor's negative Jacobian is the lagged residuals, inverse-filtered by it again.
        for coefs, lag_step in factors:
            derivatives = [rows[:, ma_offset + k, None] for k in range(coefs.shape[1])]
            filters.append(StreamingDelay(rows[:, :1], lag_step, derivatives[0]))
            filters.append(StreamingRecursiveFilter(coefs, lag_step, derivatives[0]))
            filters += [
                StreamingDelay(src, lag_step, dst) for src, dst in pairwise(derivatives)
            ]
            ma_offset += len(derivatives)

        gram = aligned_zeros(n_rows, n_rows, n_series)
        values, sar_buffer, scratch = aligned_zeros(3, max_ar_lag + n_days, n_series)
        sar_residuals = sar_buffer[: ar.shape[1] + n_days] if sar.size else values
        for offset in range(0, n_used[-1], n_days):
            start = self.lead_in + offset
            chunk = self.by_day[start - max_ar_lag : start + n_days]
            chunk.take(indices, axis=1, out=values[: len(chunk)], mode="clip")
            if sar.size:
                _compute_ar_residuals(sar, period, values, sar_residuals, scratch)
            _compute_ar_residuals(ar, 1, sar_residuals, rows[:, 0], scratch)
            for k in range(1, ar.shape[1] + 1):
                rows[:, k] = sar_residuals[:-k][-n_days:]
            for k in range(1, sar.shape[1] + 1):
                _compute_ar_residuals(
                    ar, 1, values[: -k * period], rows[:, ar.shape[1] + k], scratch
                )
            for lag_filter in filters:
                lag_filter.advance()
            _accumulate_gram(gram, rows, n_used - offset)
        lower = gram.T[:n_requested]
        return lower + np.tril(lower, -1).mT

    def minimise(
        self, indices: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run Levenberg-Marquardt (Marquardt, 1963) with independent steps for each series.

        Returns the parameters, residual sum of squares and convergence flag for each series.
        """
        best = start.copy()
        gram = self.products(indices, start)
        damping = np.full(len(start), 1e-2)
        identity = np.eye(start.shape[1])
        rtol = 2 * _MIN_IMPROVEMENT / self.n_used[indices]
        active = np.arange(len(start) if start.size else 0)
        for _ in range(_MAX_ITERATIONS):
            if not len(active):
                break
            hessian = gram[active, 1:, 1:]
            hessian += identity * (damping[active, None, None] * hessian + TOLERANCE)
            trial = (
                best[active] + np.linalg.solve(hessian, gram[active, 1:, :1])[..., 0]
            )
            invertible = np.logical_and(*map(is_invertible, self.split(trial)[2:4]))
            trial_gram = np.full((len(active), *gram.shape[1:]), np.nan)
            trial_gram[invertible] = self.products(
                indices[active[invertible]], trial[invertible]
            )
            improvement = 1 - trial_gram[:, 0, 0] / gram[active, 0, 0]
            accepted = (improvement >= 0) & np.isfinite(trial_gram).all(axis=(1, 2))
            best[active[accepted]], gram[active[accepted]] = (
                trial[accepted],
                trial_gram[accepted],
            )
            damping[active] = np.maximum(
                damping[active] * np.where(accepted, 0.2, 10), 1e-9
            )
            active = active[
                np.where(accepted, improvement > rtol[active], damping[active] < 1e6)
            ]
        return best, gram[:, 0, 0], ~np.isin(np.arange(len(start)), active)


def _minimise_nested(
    models: Sequence[_SquaredErrorObjective],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Fit each model from zero, then warm-start from a nested model on series it fits better.

    This ensures a model never fits worse than one nested in it, so their AICs are comparable.
    Each model must appear after all of its nested models.
    """
    counts = np.array([model.counts for model in models])
    n_series, n_columns, _ = models[0].columns.shape
    # All models share one parameter layout, with unused terms fixed at 0.
    has_term = [
        np.arange(width) < counts[:, [k]] for k, width in enumerate(counts.max(axis=0))
    ]
    is_free = np.pad(
        np.hstack(has_term), [(0, 0), (0, n_columns - 1)], constant_values=True
    )
    estimates = np.zeros((len(models), n_series, is_free.shape[1]))
    model_rss = np.full((len(models), n_series), np.inf)
    indices = np.arange(n_series)
    for k, model in enumerate(models):
        parameters, rss, converged = model.minimise(
            indices, estimates[k][:, is_free[k]]
        )
        nested = np.flatnonzero((is_free[k] >= is_free).all(axis=1))
        best_nested = nested[model_rss[nested].argmin(axis=0)]
        to_refit = np.flatnonzero(model_rss[best_nested, indices] < rss)
        refitted = model.minimise(
            to_refit, estimates[best_nested[to_refit], to_refit][:, is_free[k]]
        )
        parameters[to_refit], rss[to_refit], converged[to_refit] = refitted
        estimates[k][:, is_free[k]], model_rss[k] = parameters, rss
        yield parameters, rss, converged


def _build_fits(
    model: _SquaredErrorObjective,
    items: Sequence[_Differenced],
    parameters: np.ndarray,
    rss: np.ndarray,
    converged: np.ndarray,
) -> Iterator[ArimaFit | None]:
    """Yield each series' fit and forecast on the original scale, or None if the fit failed."""
    ar, sar, ma, sma, beta = model.split(parameters)
    scales = np.array([item.scales for item in items])
    beta = beta * scales[:, :1] / scales[:, 1:]
    residuals = model.errors(np.arange(len(items)), parameters, slopes=False)[:, 0]
    ma_polynomial = model.polynomial(ma, sma)
    differencing, history = np.zeros((2, len(items), model.lead_in + 1))
    shocks = np.zeros(ma_polynomial[:, 0].shape)
    regression_forecasts = []
    for k, item in enumerate(items):
        regression_term = beta[k] @ item.regressors[:, model.n_used[k] - 1 :]
        recent = residuals[k, : model.n_used[k]][-shocks.shape[1] :]
        differencing[k, : len(item.differencing)] = item.differencing
        history[k] = (
            item.values[-history.shape[1] :] - regression_term[: history.shape[1]]
        )
        shocks[k, -len(recent) :] = recent
        regression_forecasts.append(regression_term[history.shape[1] :])
    ar_polynomial = model.filtered(-ar, -sar, differencing[:, None])
    horizon = max(map(len, regression_forecasts))
    arma_forecasts = _forecast_arma(
        history, shocks * scales[:, :1], ar_polynomial, ma_polynomial, horizon
    )

    arma_coefs = parameters[:, : sum(model.counts)].tolist()
    variances = rss / model.n_used
    for k, (item, n_used) in enumerate(zip(items, model.n_used.tolist())):
        forecast = (
            regression_forecasts[k] + arma_forecasts[k, : len(regression_forecasts[k])]
        )
        is_valid = (
            n_used > len(arma_coefs[k]) + len(item.used) + 1
            and np.isfinite(forecast).all()
        )
        if is_valid and TOLERANCE**2 < variances[k] < np.inf:
            regression_coefs = [
                coef if i in item.used else None for i, coef in enumerate(beta[k])
            ]
            sigma2 = variances[k] * item.scales[0] ** 2
            yield ArimaFit(
                n_used,
                sigma2,
                arma_coefs[k] + regression_coefs,
                forecast,
                bool(converged[k]),
            )
        else:
            yield None


def fit_arimas(
    series: Sequence[tuple[np.ndarray, np.ndarray]],
    orders: Sequence[Order],
    lead_in: int,
) -> list[list[ArimaFit | None]]:
    """Batch version of ``fit_arima`` for (values, regressors) pairs, which may differ in length.

    Vectorising across series is much faster than fitting them sequentially. Each series is still
    optimised independently, so results match individual fits up to rounding error.
    """
    differencings = {
        (order.d, order.seasonal_d): order.differencing for order in orders
    }
    sorted_series = sorted(enumerate(series), key=lambda pair: len(pair[1][0]))
    items = {
        (index, *diff_orders): _Differenced.of(
            values, regressors, differencing, lead_in
        )
        for index, (values, regressors) in sorted_series
        if len(values) >= lead_in + 2
        and has_variance(values)
        and np.isfinite(regressors).all()
        for diff_orders, differencing in differencings.items()
    }
    fits = {counts: {} for counts in sorted({order.term_counts for order in orders})}
    if differenced := list(items.values()):
        n_used = np.array([len(item.values) - lead_in for item in differenced])
        # Padding is masked out. Zeros would let the filters decay into slow subnormal numbers.
        columns = np.ones(
            (
                len(items),
                len(differenced[0].columns),
                lead_in + _padded_length(n_used[-1]),
            )
        )
        for padded, item in zip(columns, differenced):
            padded[:, : len(item.values)] = item.columns
        shared_args = columns, columns[:, 0].T.copy(), n_used, lead_in
        models = [
            _SquaredErrorObjective(*shared_args, counts, orders[0].period)
            for counts in fits
        ]
        with np.errstate(all="ignore"):
            np.setbufsize(_BUFFER_VALUES)
            for model, solution in zip(models, _minimise_nested(models)):
                fits[model.counts] = dict(
                    zip(items, _build_fits(model, differenced, *solution))
                )
    return [
        [
            fits[order.term_counts].get((index, order.d, order.seasonal_d))
            for order in orders
        ]
        for index in range(len(series))
    ]


def fit_arima(
    values: np.ndarray, regressors: np.ndarray, orders: Sequence[Order], lead_in: int
) -> list[ArimaFit | None]:
    """Fit one model per order, returning None for failed fits. All orders must share a period.

    ``regressors`` has one row per regressor, possibly none. Its columns cover ``values`` followed
    by the forecast horizon. Squared residuals are summed from row ``lead_in``, which must be at
    least the largest ``Order.lead_in``. A regressor that is eliminated by differencing or is
    collinear with earlier ones gets a coefficient of None.
    """
    return fit_arimas([(values, regressors)], orders, lead_in)[0]
