"""Augmented Dickey-Fuller (ADF) unit root test."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import SALES, Keys
from retailcast.estimators.least_squares import dickey_fuller
from retailcast.operators.features import with_differences
from retailcast.operators.per_series import (
    Record,
    SeriesArrays,
    fit_per_series,
    repartition_by_series,
)

SIGNIFICANCE = 0.05

# MacKinnon (2010), regression with a constant: critical values as polynomials in 1 / n_obs.
CRITICAL_VALUES = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}
# MacKinnon (1994): the p-value's z-score as polynomials in the test statistic, below and above
# the switch point, and the range over which the approximation is valid.
_P_VALUE_COEFFS_LOW = (2.1659, 1.4412, 0.038269)
_P_VALUE_COEFFS_HIGH = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74


def p_value(statistic: float) -> float:
    """Approximate the p-value of an ADF statistic under the null hypothesis of a unit root."""
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coeffs = _P_VALUE_COEFFS_LOW if statistic <= _SWITCH else _P_VALUE_COEFFS_HIGH
    z_score = sum(coeff * statistic**power for power, coeff in enumerate(coeffs))
    return math.erfc(-z_score / math.sqrt(2)) / 2


def stationarity_tests(
    series: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    diff_lags: Sequence[int] = (0,),
) -> DataFrame:
    """Run the ADF test on each series differenced at each ``diff_lag``; 0 means no differencing.

    The number of lagged differences in the regression is selected by AIC. A series that is too
    short, constant or perfectly predictable is still returned, with null results.
    """
    columns_by_lag = {lag: f"diff_{lag}" if lag else value_col for lag in diff_lags}

    def run_adf_tests(arrays: SeriesArrays) -> Iterator[Record]:
        for lag, column in columns_by_lag.items():
            record = {"diff_lag": lag}
            if fit := dickey_fuller(arrays[column][~np.isnan(arrays[column])]):
                record |= fit._asdict() | {"p_value": p_value(fit.adf_stat)}
            yield record

    diff_df = with_differences(
        repartition_by_series(series, keys),
        keys,
        value_col,
        [lag for lag in diff_lags if lag],
    )
    adf_results = fit_per_series(
        diff_df,
        keys,
        list(columns_by_lag.values()),
        run_adf_tests,
        "diff_lag int, adf_stat double, p_value double, used_lags int, n_obs bigint",
    )
    critical_values = {
        name: sum(coeff / F.pow("n_obs", power) for power, coeff in enumerate(coeffs))
        for name, coeffs in CRITICAL_VALUES.items()
    }
    return adf_results.withColumns(
        critical_values | {"is_stationary": F.col("p_value") <= SIGNIFICANCE}
    )
