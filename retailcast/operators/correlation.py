"""Autocorrelation and partial autocorrelation with 95% bands. Constant series produce no rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import SALES, Keys
from retailcast.functions.history import array_sum, collect_in_date_order, evaluate_once

MAX_LAG = 60
# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959964


def _compute_acf(df: DataFrame, keys: Keys, value_col: str, max_lag: int) -> DataFrame:
    """Return one row per series and ``lag_rows``, with ``acf`` and the series length ``n``."""
    centred_df = (
        df.groupBy(*keys)
        .agg(
            collect_in_date_order(value_col)[value_col].alias("values"),
            F.avg(value_col).alias("mean"),
        )
        .filter(F.array_max("values") > F.array_min("values"))
        .select(
            *keys,
            F.size("values").alias("n"),
            F.transform("values", lambda x: x - F.col("mean")).alias("deviations"),
        )
    )
    # The lagged products are generated and summed within one stage, so they are never shuffled.
    lag = F.col("lag_rows")
    last_index = F.col("n") - 1
    deviations = F.col("deviations")
    lags = F.sequence(F.lit(0), F.least(last_index, F.lit(max_lag)))
    sums_df = (
        centred_df.withColumn("lag_rows", F.explode(lags))
        .withColumn("t", F.explode(F.sequence(lag, last_index)))
        .groupBy(*keys, "n", "lag_rows")
        .agg(
            F.sum(deviations[F.col("t")] * deviations[F.col("t") - lag]).alias(
                "products"
            )
        )
    )
    lag_0_sum = F.first("products").over(Window.partitionBy(*keys).orderBy(lag))
    return sums_df.withColumn("acf", F.try_divide("products", lag_0_sum))


def _with_confidence_band(
    df: DataFrame, keys: Keys, stat_col: str, half_width: Column
) -> DataFrame:
    is_lagged = F.col("lag_rows") > 0
    bands_df = df.withColumn("band_95", F.when(is_lagged, half_width).otherwise(0.0))
    is_significant = is_lagged & (F.abs(stat_col) > F.col("band_95"))
    return bands_df.select(
        *keys, "lag_rows", stat_col, "band_95", is_significant.alias("is_significant")
    )


def autocorrelation(
    df: DataFrame, keys: Keys, value_col: str = SALES, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute ``acf`` at lags 0 to ``max_lag`` using the full-series mean, with Bartlett's band."""
    prior_lags_window = (
        Window.partitionBy(*keys)
        .orderBy("lag_rows")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_squares = F.sum(F.when(F.col("lag_rows") > 0, F.pow("acf", 2))).over(
        prior_lags_window
    )
    half_width = Z_95 * F.sqrt((1 + 2 * F.zeroifnull(sum_squares)) / F.col("n"))
    return _with_confidence_band(
        _compute_acf(df, keys, value_col, max_lag), keys, "acf", half_width
    )


def _dot(left: Column, right: Column) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def _durbin_levinson(correlations: Column) -> Column:
    """Compute the PACF starting at lag 0 from the ACF starting at lag 1 (Durbin, 1960)."""

    def fit_next_order(state: Column, correlation: Column) -> Column:
        coefs = state["weights"]
        reversed_coefs = F.reverse(coefs)
        prior_acf = F.slice(correlations, 1, F.size(coefs))
        pacf = F.try_divide(
            correlation - _dot(reversed_coefs, prior_acf), 1 - _dot(coefs, prior_acf)
        )

        def update_state(reflection_coef: Column) -> Column:
            updated_coefs = F.zip_with(
                coefs, reversed_coefs, lambda a, b: a - reflection_coef * b
            )
            return F.struct(
                F.concat(updated_coefs, F.array(reflection_coef)).alias("weights"),
                F.concat(state["partials"], F.array(reflection_coef)).alias("partials"),
            )

        return evaluate_once(pacf, update_state)

    initial_state = F.struct(
        F.array().cast("array<double>").alias("weights"),
        F.array(F.lit(1.0)).alias("partials"),
    )
    return F.aggregate(
        correlations, initial_state, fit_next_order, lambda state: state["partials"]
    )


def partial_autocorrelation(
    df: DataFrame, keys: Keys, value_col: str = SALES, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute Yule-Walker ``pacf`` at lags 0 to ``max_lag``, below half the series length."""
    lagged_acf = F.when(F.col("lag_rows") > 0, F.struct("lag_rows", "acf"))
    pacf_df = (
        _compute_acf(df, keys, value_col, max_lag)
        .filter(F.col("lag_rows") < F.floor(F.col("n") / 2))
        .groupBy(*keys, "n")
        .agg(F.sort_array(F.collect_list(lagged_acf))["acf"].alias("acf"))
        .select(
            *keys,
            "n",
            F.posexplode(_durbin_levinson(F.col("acf"))).alias("lag_rows", "pacf"),
        )
    )
    return _with_confidence_band(pacf_df, keys, "pacf", Z_95 / F.sqrt("n"))
