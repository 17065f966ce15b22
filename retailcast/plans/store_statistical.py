"""Per-store statistical models that forecast the full holdout from the last training day.

Only stores with at least 60 training days before the 90-day holdout are included.
"""

from pyspark.sql import DataFrame, SparkSession

from retailcast.columns import DATE, STORE_KEYS, REGRESSORS, STORE_DAY_KEYS
from retailcast.operators import sarima
from retailcast.operators.baselines import holdout_rows
from retailcast.operators.calendar import with_holidays
from retailcast.operators.calendar_regression import calendar_forecasts
from retailcast.operators.features import regressor_matrix
from retailcast.operators.holt_winters import SMOOTHING_WEIGHTS, fit_holt_winters
from retailcast.operators.per_series import repartition_by_series
from retailcast.operators.scoring import join_forecast_paths, leaderboard
from retailcast.operators.splits import with_holdout
from retailcast.plans.comparisons import CALENDAR_MODELS, SARIMA_MODELS, SARIMAX_MODELS
from retailcast.plans.inputs import load_store_drivers, load_store_sales
from retailcast.runtime import checkpoint
from retailcast.settings import MIN_TRAIN
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.tables import read_table


def _split(series: DataFrame) -> DataFrame:
    return with_holdout(
        repartition_by_series(series, STORE_KEYS), STORE_KEYS, min_train=MIN_TRAIN
    )


def _fit_sarimax(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit per-store SARIMAX models on the drivers and return the train/test split and the fits."""
    split_df = _split(regressor_matrix(load_store_drivers(spark, data_dir), STORE_KEYS))
    return split_df, sarima.fit_orders(
        split_df, STORE_KEYS, [sarima.SARIMAX_ORDER], REGRESSORS
    )


def store_holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's holdout using Holt-Winters with additive weekly seasonality."""
    split_df = _split(load_store_sales(spark, data_dir))
    fits = fit_holt_winters(split_df, STORE_KEYS)
    return join_forecast_paths(
        holdout_rows(split_df, STORE_KEYS), fits, STORE_KEYS, SMOOTHING_WEIGHTS
    )


def store_yearly_seasonal_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store's holdout from only trend, weekly and yearly seasonality and holidays."""
    output = OutputFolder.at(spark, output_dir)
    split_df = _split(load_store_sales(spark, data_dir))
    holidays = read_table(spark, data_dir, "holiday_calendar")
    predictions = calendar_forecasts(
        with_holidays(split_df, holidays, DATE), STORE_KEYS
    )
    holdout_df = holdout_rows(split_df, STORE_KEYS).drop("step_no")
    forecasts = output.write(
        RESULT, holdout_df.join(predictions, list(STORE_DAY_KEYS), "left")
    )
    output.write("scores", leaderboard(forecasts, STORE_KEYS, CALENDAR_MODELS))
    return forecasts


def store_sarima_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likelihood and AIC of all 144 SARIMA orders per store, flagging the best one."""
    fits = sarima.fit_orders(_split(load_store_sales(spark, data_dir)), STORE_KEYS)
    return sarima.search_report(fits, STORE_KEYS)


def store_sarima_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store's holdout with its best SARIMA order; write orders and error metrics."""
    output = OutputFolder.at(spark, output_dir)
    split_df = _split(load_store_sales(spark, data_dir))
    best_fits = checkpoint(
        sarima.select_best_fits(sarima.fit_orders(split_df, STORE_KEYS), STORE_KEYS)
    )
    forecasts = join_forecast_paths(
        holdout_rows(split_df, STORE_KEYS), best_fits, STORE_KEYS, ["model_order"]
    )
    forecasts = output.write(
        RESULT, forecasts.withColumnRenamed("model_order", "best_order")
    )
    output.write_all(
        best_orders=best_fits.select(*STORE_KEYS, *sarima.FIT_SUMMARY),
        scores=leaderboard(forecasts, STORE_KEYS, SARIMA_MODELS),
    )
    return forecasts


def store_sarimax_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store's holdout with SARIMAX on its drivers; write parameters and metrics."""
    output = OutputFolder.at(spark, output_dir)
    split_df, fits = _fit_sarimax(spark, data_dir)
    fits = checkpoint(fits)
    forecasts = join_forecast_paths(
        holdout_rows(split_df, STORE_KEYS), fits, STORE_KEYS, ["aic"]
    )
    forecasts = output.write(RESULT, forecasts)
    output.write_all(
        fits=fits.select(*STORE_KEYS, *sarima.FIT_SUMMARY),
        parameters=sarima.fitted_parameters(fits, STORE_KEYS),
        scores=leaderboard(forecasts, STORE_KEYS, SARIMAX_MODELS),
    )
    return forecasts


def store_sarimax_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top 15 SARIMAX parameters by magnitude, preserving their signs."""
    _, fits = _fit_sarimax(spark, data_dir)
    return sarima.largest_parameters(fits, STORE_KEYS)
