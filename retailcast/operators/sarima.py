"""Seasonal ARIMA: order grid search, exogenous regressors and per-series holdout forecasts."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import SALES, Keys
from retailcast.estimators.arima import ArimaFit, Order, fit_arimas
from retailcast.operators.per_series import (
    Record,
    SeriesArrays,
    fit_in_batches,
    mask_test_values,
)
from retailcast.operators.ranking import with_rank_in_series
from retailcast.settings import SEASONAL_PERIOD

# p and q from 0 to 2; d and the seasonal P, D and Q from 0 to 1.
ORDER_GRID = tuple(
    Order(*orders, SEASONAL_PERIOD)
    for orders in itertools.product(*map(range, (3, 2, 3, 2, 2, 2)))
)
# Order of the SARIMAX model, a regression on drivers with seasonal ARIMA errors.
SARIMAX_ORDER = Order(2, 0, 2, 1, 1, 1, SEASONAL_PERIOD)
TOP_PARAMETERS = 15
FIT_SUMMARY = ("model_order", "aic", "converged")

_FIT_FIELDS = (
    "model_order string, n_params int, n_used bigint, sigma2 double, converged boolean, "
    "parameters array<struct<term_name: string, coefficient: double>>, path array<double>"
)


def fit_orders(
    split_df: DataFrame,
    keys: Keys,
    orders: Sequence[Order] = ORDER_GRID,
    regressors: Sequence[str] = (),
    value: str = SALES,
) -> DataFrame:
    """Fit every order to the training rows of every series in ``split_df``.

    Returns one row per series and ``model_order`` with its log-likelihood, ``aic``, ``parameters``
    and ``path``, the forecast for the ``is_test`` rows using their regressors but not their
    actuals. A failed fit yields nulls instead of raising, and ``converged`` is false if the
    iteration limit was reached. All orders are scored on the same rows.
    """
    lead_in = max(order.lead_in for order in orders)
    order_metadata = [
        (order.label, [*order.term_names, *regressors]) for order in orders
    ]

    def extract_endog_exog(arrays: SeriesArrays) -> tuple[np.ndarray, np.ndarray]:
        is_test = arrays["is_test"]
        exog = np.array([arrays[name] for name in regressors]).reshape(-1, len(is_test))
        return arrays[value][~is_test], exog

    def to_records(fits: Sequence[ArimaFit | None]) -> Iterator[Record]:
        for (label, term_names), fit in zip(order_metadata, fits):
            record = {"model_order": label, "n_params": len(term_names) + 1}
            if fit:
                record["n_params"] -= fit.coefficients.count(None)
                record |= fit._asdict() | {
                    "parameters": list(zip(term_names, fit.coefficients))
                }
            yield record

    def fit_batch(batch: Sequence[SeriesArrays]) -> Iterator[Iterator[Record]]:
        return map(
            to_records, fit_arimas([*map(extract_endog_exog, batch)], orders, lead_in)
        )

    input_cols = [value, "is_test", *regressors]
    fits = fit_in_batches(
        mask_test_values(split_df, value), keys, input_cols, fit_batch, _FIT_FIELDS
    )
    log_likelihood = -F.col("n_used") * (F.log(2 * math.pi * F.col("sigma2")) + 1) / 2
    return fits.withColumns(
        {
            "log_likelihood": log_likelihood,
            "aic": 2 * F.col("n_params") - 2 * log_likelihood,
        }
    )


def _with_best_fit_flag(fits: DataFrame, keys: Keys) -> DataFrame:
    sort_order = [F.asc_nulls_last("aic"), F.asc("model_order")]
    ranked_df = with_rank_in_series(fits, keys, sort_order, "place")
    return ranked_df.withColumn("is_best", (F.col("place") == 1) & F.isnotnull("aic"))


def search_report(fits: DataFrame, keys: Keys) -> DataFrame:
    """Return fit statistics per order; ``is_best`` flags the one ``select_best_fits`` keeps."""
    report_cols = ("n_params", "n_used", "sigma2", "log_likelihood", "aic", "is_best")
    return _with_best_fit_flag(fits, keys).select(*keys, "model_order", *report_cols)


def select_best_fits(fits: DataFrame, keys: Keys) -> DataFrame:
    """Select each series' lowest-AIC fit, if any succeeded, breaking ties by the smaller order."""
    return _with_best_fit_flag(fits, keys).filter("is_best").select(*fits.columns)


def fitted_parameters(fits: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per parameter, including the variance. Unidentified coefficients are null."""
    variance = F.struct(
        F.lit("sigma2").alias("term_name"), F.col("sigma2").alias("coefficient")
    )
    return fits.select(*keys, F.inline(F.concat("parameters", F.array(variance))))


def largest_parameters(
    fits: DataFrame, keys: Keys, n: int = TOP_PARAMETERS
) -> DataFrame:
    """Return each series' top ``n`` signed parameters by absolute value (``magnitude_rank``)."""
    non_null_df = fitted_parameters(fits, keys).filter(F.isnotnull("coefficient"))
    sort_order = [F.abs("coefficient").desc(), F.asc("term_name")]
    ranked_df = with_rank_in_series(non_null_df, keys, sort_order, "magnitude_rank")
    return ranked_df.filter(F.col("magnitude_rank") <= n).select(
        *keys, "magnitude_rank", "term_name", "coefficient"
    )
