"""Classical decomposition into trend, seasonal and residual components.

A row's phase is its position in the series modulo the period. Every window here is partitioned
by the series keys, with or without the phase, so the rows are shuffled only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import DATE, SALES, Keys
from retailcast.functions.windows import series_row_number, rolling, series_length
from retailcast.settings import SEASONAL_PERIOD

# A residual standard deviation below this is floating-point noise from a perfect fit.
_MIN_DEVIATION = 1e-6
# Values whose relative difference is below this are treated as equal.
_RELATIVE_TOLERANCE = 1e-12


def _with_trend(df: DataFrame, keys: Keys, value_col: str, period: int) -> DataFrame:
    half_period = period // 2
    centred = rolling("avg", value_col, period, keys, ending=half_period)
    if period % 2 == 0:
        centred = (
            centred + rolling("avg", value_col, period, keys, ending=half_period - 1)
        ) / 2
    trend = F.when(series_length(keys) >= 2 * period, centred)
    return df.withColumns({"trend": trend, "row_no": series_row_number(keys)})


def _with_phase_means(
    df: DataFrame, keys: Keys, detrended: Column, period: int
) -> DataFrame:
    phase_window = Window.partitionBy(*keys, F.col("row_no") % period)
    full_series_window = Window.partitionBy(*keys)
    first_cycle = F.when(F.col("row_no") <= period, F.col("phase_mean"))
    has_every_phase = F.count(first_cycle).over(full_series_window) == period
    return df.withColumn("phase_mean", F.avg(detrended).over(phase_window)).withColumn(
        "cycle_mean",
        F.when(has_every_phase, F.avg(first_cycle).over(full_series_window)),
    )


def additive_decomposition(
    df: DataFrame, keys: Keys, value_col: str = SALES, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Decompose ``value_col`` into ``trend + seasonal + resid``.

    The trend is a centred moving average, so it and the residual are null at both ends. All
    components are null for series shorter than two periods.
    """
    detrended = F.col(value_col) - F.col("trend")
    phase_df = _with_phase_means(
        _with_trend(df, keys, value_col, period), keys, detrended, period
    )
    seasonal = F.col("phase_mean") - F.col("cycle_mean")
    resid = (detrended - seasonal).alias("resid")
    return phase_df.select(
        *keys, DATE, value_col, "trend", seasonal.alias("seasonal"), resid
    )


def multiplicative_decomposition(
    df: DataFrame, keys: Keys, value_col: str = SALES, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Decompose ``value_col`` into ``trend * seasonal_index * resid_index``.

    The indexes are estimated only from rows with a positive value and trend. They are null for a
    series if any of its phases has no such row.
    """
    ratio = F.when(
        (F.col(value_col) > 0) & (F.col("trend") > 0), F.try_divide(value_col, "trend")
    )
    phase_df = _with_phase_means(
        _with_trend(df, keys, value_col, period), keys, ratio, period
    )
    seasonal_index = F.try_divide("phase_mean", "cycle_mean")
    return phase_df.select(
        *keys,
        DATE,
        value_col,
        "trend",
        seasonal_index.alias("seasonal_index"),
        F.try_divide(ratio, seasonal_index).alias("resid_index"),
    )


def detect_residual_outliers(
    df: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    period: int = SEASONAL_PERIOD,
    threshold: float = 3.0,
) -> DataFrame:
    """Return rows whose additive residual has an absolute per-series z-score over ``threshold``."""
    resid_std = F.stddev_samp("resid").over(Window.partitionBy(*keys))
    return (
        additive_decomposition(df, keys, value_col, period)
        .withColumn(
            "z_score", F.when(resid_std >= _MIN_DEVIATION, F.col("resid") / resid_std)
        )
        .filter(F.abs("z_score") > threshold)
        .select(*keys, DATE, value_col, "resid", "z_score")
    )


def seasonal_amplitude(
    df: DataFrame, keys: Keys, value_col: str = SALES, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Regress each full period's range (``swing``) on its mean (``level``), per series.

    A range that grows with the level suggests a multiplicative model. The slope and correlation
    are null with fewer than three full periods, or if the level or range is constant.
    """
    is_full_period = F.count("*") == period
    periods_df = (
        df.withColumn("block_no", F.floor((series_row_number(keys) - 1) / period))
        .groupBy(*keys, "block_no")
        .agg(
            F.when(is_full_period, F.avg(value_col)).alias("level"),
            F.when(is_full_period, F.max(value_col) - F.min(value_col)).alias("swing"),
        )
    )
    tolerance = _RELATIVE_TOLERANCE * F.max(F.abs("level") + F.col("swing"))
    is_defined = (
        (F.count("level") >= 3)
        & (F.max("level") - F.min("level") > tolerance)
        & (F.max("swing") - F.min("swing") > tolerance)
    )
    covariance = F.when(is_defined, F.covar_pop("level", "swing"))
    return periods_df.groupBy(*keys).agg(
        F.count("level").alias("n_blocks"),
        F.avg("level").alias("mean_level"),
        F.avg("swing").alias("mean_swing"),
        F.try_divide(covariance, F.var_pop("level")).alias("swing_slope"),
        F.try_divide(covariance, F.stddev_pop("level") * F.stddev_pop("swing")).alias(
            "swing_corr"
        ),
    )
