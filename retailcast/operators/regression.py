"""Ordinary least squares of sales on their drivers, one regression per series."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from retailcast.columns import REGRESSORS, SALES, Keys
from retailcast.estimators.least_squares import fit_ols, has_variance
from retailcast.operators.per_series import Record, SeriesArrays, fit_per_series
from retailcast.settings import MIN_TRAIN


def driver_effects(
    series: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    regressors: Sequence[str] = REGRESSORS,
    min_rows: int = MIN_TRAIN,
) -> DataFrame:
    """Return a ``coefficient`` in original units per series and ``term_name``, with ``r_squared``.

    Short and constant series are skipped. A regressor that is constant within a series gets a
    null coefficient; if the others are collinear, all of the series' results are null.
    """

    def fit_series(arrays: SeriesArrays) -> Iterator[Record]:
        target = arrays[value_col]
        if len(target) < min_rows or not has_variance(target):
            return
        fit = fit_ols(np.column_stack([arrays[name] for name in regressors]), target)
        for term, coefficient in zip(("intercept", *regressors), fit.coefficients):
            yield {
                "term_name": term,
                "coefficient": coefficient,
                "r_squared": fit.r_squared,
            }

    output_schema = "term_name string, coefficient double, r_squared double"
    return fit_per_series(
        series, keys, [value_col, *regressors], fit_series, output_schema
    )
