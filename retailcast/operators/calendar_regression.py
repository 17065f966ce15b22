"""Per-series regression on calendar features: trend, weekday, yearly seasonality and holidays."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, SALES, Keys
from retailcast.estimators.least_squares import fit_ols
from retailcast.operators.per_series import (
    Record,
    SeriesArrays,
    fit_per_series,
    mask_test_values,
)

YEAR_DAYS = 365.25
N_HARMONICS = 10
# With under two years of history, yearly seasonality cannot be distinguished from the trend.
MIN_DAYS_FOR_CYCLE = 730


def calendar_forecasts(
    split_df: DataFrame, keys: Keys, value_col: str = SALES
) -> DataFrame:
    """Return each test date's ``forecast`` with its ``yearly_effect`` and ``holiday_effect``.

    ``split_df`` must have ``is_test`` and ``is_holiday``. One OLS model is fitted per series.
    Effects that cannot be estimated from the training rows are 0, and weekdays unseen in training
    get a null forecast. Series with collinear features produce no rows.
    """

    def fit_and_predict(arrays: SeriesArrays) -> Iterator[Record]:
        is_train = ~arrays["is_test"]
        weekday = arrays["weekday"]
        elapsed = (arrays[DATE] - arrays[DATE][0]).astype(float)
        n_harmonics = N_HARMONICS if elapsed[is_train][-1] >= MIN_DAYS_FOR_CYCLE else 0
        angles = np.outer(
            elapsed, 2 * np.pi * np.arange(1, n_harmonics + 1) / YEAR_DAYS
        )
        train_weekdays = np.unique(weekday[is_train])
        dummies = weekday[:, None] == train_weekdays[1:]
        features = np.c_[
            arrays["is_holiday"], np.sin(angles), np.cos(angles), elapsed, dummies
        ]
        intercept, *slopes = fit_ols(
            features[is_train], arrays[value_col][is_train]
        ).coefficients
        if intercept is None:
            return
        for row in np.flatnonzero(~is_train):
            effects = features[row] * [slope or 0.0 for slope in slopes]
            yield {
                DATE: arrays[DATE][row].item(),
                "forecast": (
                    intercept + effects.sum()
                    if weekday[row] in train_weekdays
                    else None
                ),
                "yearly_effect": effects[1 : 1 + 2 * n_harmonics].sum(),
                "holiday_effect": effects[0],
            }

    return fit_per_series(
        mask_test_values(split_df, value_col).withColumn("weekday", F.weekday(DATE)),
        keys,
        [value_col, "is_test", "is_holiday", "weekday"],
        fit_and_predict,
        f"{DATE} date, forecast double, yearly_effect double, holiday_effect double",
    )
