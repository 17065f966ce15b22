"""Additive Holt-Winters smoothing, fitted separately to every series."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from retailcast.columns import SALES, Keys
from retailcast.estimators.smoothing import holt_winters
from retailcast.operators.per_series import (
    Record,
    SeriesArrays,
    fit_per_series,
    mask_test_values,
)
from retailcast.settings import SEASONAL_PERIOD

SMOOTHING_WEIGHTS = ("alpha", "beta", "gamma")


def fit_holt_winters(
    split: DataFrame, keys: Keys, value: str = SALES, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Return one row per series with its smoothing weights and test-set forecast (``path``)."""

    def fit_series(arrays: SeriesArrays) -> Iterator[Record]:
        is_test = arrays["is_test"]
        if fit := holt_winters(arrays[value][~is_test], period, int(is_test.sum())):
            yield fit._asdict()

    result_ddl = "alpha double, beta double, gamma double, path array<double>"
    return fit_per_series(
        mask_test_values(split, value), keys, [value, "is_test"], fit_series, result_ddl
    )
