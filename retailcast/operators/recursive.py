"""Recursive multi-step forecasting: each prediction is used in the features of later days.

Each series is aggregated to one row holding its last four weeks. Predictions are appended to that
row one step at a time for all series at once, so a longer horizon adds no shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import CALENDAR_FIELDS, DATE, DRIVERS, SALES, Keys
from retailcast.functions.calendar import date_fields
from retailcast.functions.history import (
    collect_in_date_order,
    extend,
    nth_from_end,
    history_features,
    mean_of_last,
    next_day_features,
)
from retailcast.functions.windows import count_following_rows, series_length
from retailcast.operators.baselines import NAIVE, ROLLING_MEAN, SEASONAL_NAIVE
from retailcast.operators.calendar import with_future_days
from retailcast.runtime import checkpoint
from retailcast.settings import HORIZON, SEASONAL_PERIOD, WARM_UP

# A function that adds a ``forecast`` column to a DataFrame of model features.
Predictor = Callable[[DataFrame], DataFrame]

_STEPS_PER_CHECKPOINT = 5


def collect_series_tails(
    series: DataFrame, keys: Keys, columns: Sequence[str], length: int = WARM_UP
) -> DataFrame:
    """Return ``n_rows``, ``last_date`` and an array of each column's last values per series."""
    return (
        series.withColumns(
            {"n_rows": series_length(keys), "_after": count_following_rows(keys)}
        )
        .filter(F.col("_after") < length)
        .groupBy(*keys, "n_rows")
        .agg(
            F.max(DATE).alias("last_date"),
            collect_in_date_order(*columns).alias("recent"),
        )
        .withColumns(
            {name: F.expr(f"CAST(recent.{name} AS array<double>)") for name in columns}
        )
        .drop("recent")
    )


def _weekly_mean(history: Column) -> Column:
    return mean_of_last(history, SEASONAL_PERIOD)


def _collect_last_week(
    series: DataFrame, keys: Keys, columns: Sequence[str]
) -> DataFrame:
    return collect_series_tails(series, keys, columns, SEASONAL_PERIOD).filter(
        F.col("n_rows") >= SEASONAL_PERIOD
    )


def recursive_baselines(
    series: DataFrame, keys: Keys, value_col: str = SALES, horizon: int = HORIZON
) -> DataFrame:
    """Compute naive, seasonal naive and rolling mean forecasts for series of at least a week."""
    baselines = {
        NAIVE: lambda history: nth_from_end(history, 1),
        SEASONAL_NAIVE: lambda history: nth_from_end(history, SEASONAL_PERIOD),
        ROLLING_MEAN: _weekly_mean,
    }
    paths = _collect_last_week(series, keys, [value_col]).withColumns(
        {
            name: extend(F.col(value_col), horizon, step_fn)
            for name, step_fn in baselines.items()
        }
    )
    forecast_exprs = (
        f"element_at({name}, {SEASONAL_PERIOD} + step_no) AS {name}"
        for name in baselines
    )
    future_df = with_future_days(paths, horizon)
    return future_df.selectExpr(*keys, "step_no", "forecast_date", *forecast_exprs)


def _with_outlook(tails: DataFrame, drivers: Sequence[str], horizon: int) -> DataFrame:
    """Replace the ``drivers`` arrays with ``outlook``, one struct of features per future day."""

    def build_step_features(step: Column) -> Column:
        driver_values = F.transform(
            "_paths", lambda path: F.element_at(path, step - horizon - 1)
        )
        fields = {name: driver_values[index] for index, name in enumerate(drivers)}
        fields |= {"is_holiday": F.lit(0), **date_fields(F.date_add("last_date", step))}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    histories = F.array(*drivers).cast("array<array<double>>")
    paths = F.transform(
        histories, lambda history: extend(history, horizon, _weekly_mean)
    )
    return (
        tails.withColumn("_paths", paths)
        .withColumn(
            "outlook",
            F.transform(F.sequence(F.lit(1), F.lit(horizon)), build_step_features),
        )
        .drop("_paths", *drivers)
    )


def _explode_outlook(origins: DataFrame) -> DataFrame:
    return origins.selectExpr(
        "*", "posexplode_outer(outlook) AS (index, day)"
    ).selectExpr(
        "*",
        "index + 1 AS step_no",
        "date_add(last_date, index + 1) AS forecast_date",
        "day.*",
    )


def projected_drivers(
    series: DataFrame, keys: Keys, horizon: int = HORIZON
) -> DataFrame:
    """Project drivers for days with no planned values, using a recursive 7-day rolling mean.

    All future days are assumed to be non-holidays.
    """
    future_df = _explode_outlook(
        _with_outlook(_collect_last_week(series, keys, DRIVERS), DRIVERS, horizon)
    )
    return future_df.select(
        *keys, "step_no", "forecast_date", *DRIVERS, *CALENDAR_FIELDS
    )


def forecast_origins(
    series: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    drivers: Sequence[str] = DRIVERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build the initial state of a recursive forecast for each series of at least four weeks.

    ``history`` holds the latest values. ``outlook`` holds one struct per future day with the
    exogenous features: ``drivers``, projected as in ``projected_drivers``, and calendar fields.
    """
    tails = collect_series_tails(series, keys, [value_col, *drivers]).filter(
        F.col("n_rows") >= WARM_UP
    )
    return _with_outlook(tails, drivers, horizon).select(
        *keys, "last_date", F.col(value_col).alias("history"), "outlook"
    )


def _outlook_fields(origins: DataFrame) -> list[str]:
    return origins.schema["outlook"].dataType.elementType.names


def revise_outlook(
    origins: DataFrame, keys: Keys, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Override assumed future features, such as the holiday flag, with known values.

    ``update_fn`` receives one row per series and ``forecast_date`` with the assumed features as
    columns. It must return the same rows and may update any of those features.
    """
    updated_df = update_fn(_explode_outlook(origins).drop("outlook"))
    step_struct = F.struct(
        "step_no", F.struct(*_outlook_fields(origins)).alias("inputs")
    )
    return updated_df.groupBy(*keys, "last_date").agg(
        F.any_value("history").alias("history"),
        F.sort_array(F.collect_list(step_struct))["inputs"].alias("outlook"),
    )


def recursive_forecast(origins: DataFrame, keys: Keys, predict: Predictor) -> DataFrame:
    """Return one row per origin and outlook day, with the ``forecast`` and its input features."""
    exog_cols = _outlook_fields(origins)
    next_day = F.get("outlook", F.size("history") - WARM_UP)
    step_features = next_day_features(F.col("history")) | {
        name: next_day[name] for name in exog_cols
    }
    extended_history = F.concat("history", F.array("forecast")).alias("history")
    passthrough_cols = origins.drop("history").columns

    paths = checkpoint(origins)
    horizon = paths.agg(F.max(F.size("outlook"))).first()[0] or 0
    for step_no in range(1, horizon + 1):
        paths = predict(paths.withColumns(step_features)).select(
            *passthrough_cols, extended_history
        )
        if step_no % _STEPS_PER_CHECKPOINT == 0:
            paths = checkpoint(paths)
    forecasts = _explode_outlook(paths).selectExpr(
        *keys,
        "step_no",
        "forecast_date",
        f"element_at(history, {WARM_UP} + step_no) AS forecast",
        "history",
        *exog_cols,
    )
    features = history_features(
        lambda lag: F.expr(f"get(history, step_no + {WARM_UP - 1 - lag})"),
        oldest_first=True,
    )
    return forecasts.withColumns(features).drop("history")
