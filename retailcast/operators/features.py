"""Smoothing, differencing and feature engineering. Model features never use same-day sales."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import (
    CALENDAR_FIELDS,
    DATE,
    DRIVERS,
    FEATURES,
    REGRESSORS,
    SALES,
    Keys,
)
from retailcast.functions.calendar import one_hot_encode
from retailcast.functions.missing import all_not_null, nan_to_null
from retailcast.functions.parsing import parse_double
from retailcast.functions.windows import series_row_number, rolling, series_lag
from retailcast.settings import LAGS, MEAN_SPANS, SEASONAL_PERIOD, STD_SPAN, WARM_UP

IS_FINITE = "is_finite"

log = logging.getLogger(__name__)


def with_moving_averages(
    series: DataFrame, keys: Keys, value: str = SALES, spans: Sequence[int] = MEAN_SPANS
) -> DataFrame:
    """Add ``sales_ma_<span>``: the mean of the last ``span`` rows, including the current row."""
    return series.withColumns(
        {
            f"sales_ma_{span}": rolling("avg", value, span, keys, ending=0)
            for span in spans
        }
    )


def with_differences(
    series: DataFrame,
    keys: Keys,
    value: str = SALES,
    lags: Sequence[int] = (1, SEASONAL_PERIOD),
) -> DataFrame:
    """Add ``diff_<lag>``: the difference from the value ``lag`` rows earlier."""
    return series.withColumns(
        {f"diff_{lag}": F.col(value) - series_lag(value, lag, keys) for lag in lags}
    )


def with_history_features(
    series: DataFrame, keys: Keys, value: str = SALES
) -> DataFrame:
    """Add lags, rolling means and a rolling standard deviation, all excluding the current row."""
    return series.withColumns(
        {
            **{f"lag_{n}": series_lag(value, n, keys).cast("double") for n in LAGS},
            **{
                f"roll_mean_{n}": rolling("avg", value, n, keys, ending=-1)
                for n in MEAN_SPANS
            },
            f"roll_std_{STD_SPAN}": rolling(
                "stddev_samp", value, STD_SPAN, keys, ending=-1
            ),
        }
    )


def drop_incomplete(
    series: DataFrame,
    keys: Keys,
    required: Sequence[str] = (*DRIVERS, *CALENDAR_FIELDS),
) -> DataFrame:
    """Drop each series' warm-up rows and any row with a null in a ``required`` column."""
    is_usable = (series_row_number(keys) > WARM_UP) & all_not_null(required)
    return series.withColumn("_usable", is_usable).filter("_usable").drop("_usable")


def feature_matrix(daily: DataFrame, keys: Keys) -> DataFrame:
    """Return sales and the 17 tree features, computed before incomplete rows are dropped."""
    complete_rows = drop_incomplete(with_history_features(daily, keys), keys)
    return complete_rows.select(*keys, DATE, SALES, *FEATURES)


def filter_finite_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows flagged ``IS_FINITE`` and log a warning with the number dropped.

    Trees cannot train on infinite sales or features, and one bad report must not fail all series.
    """
    if n_dropped := rows.filter(~F.col(IS_FINITE)).count():
        log.warning(
            "%d rows with an infinite value are left out of training", n_dropped
        )
    return rows.filter(IS_FINITE).drop(IS_FINITE)


def cast_to_double(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, converting non-numeric strings and NaN to null."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                parse_double(F.col(name))
                if dtypes[name] == "string"
                else nan_to_null(name)
            )
            for name in columns
        }
    )


def with_weekday_indicators(daily: DataFrame) -> DataFrame:
    """Add indicators ``dow_1`` to ``dow_6``. Monday is omitted to avoid perfect collinearity."""
    return daily.withColumns(one_hot_encode("day_of_week", "dow", range(1, 7)))


def regressor_matrix(daily: DataFrame, keys: Keys) -> DataFrame:
    """Return sales and the 14 regressors as doubles for all rows, filling missing values with 0."""
    columns = [SALES, *REGRESSORS]
    numeric_rows = cast_to_double(with_weekday_indicators(daily), columns)
    return numeric_rows.select(*keys, DATE, *columns).fillna(0.0, columns)
