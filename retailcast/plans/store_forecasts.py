"""Publish forecasts, run backtests and score new days with the pooled gradient-boosted model."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import (
    DATE,
    HISTORY_FEATURES,
    STORE_KEYS,
    SALES,
    STORE,
    STORE_DAY_KEYS,
)
from retailcast.operators.baselines import SEASONAL_NAIVE, with_baseline
from retailcast.operators.calendar import latest_date
from retailcast.operators.features import feature_matrix, with_history_features
from retailcast.operators.planning import apply_plans
from retailcast.operators.pooled_trees import PooledModel, fit_pooled
from retailcast.operators.recursive import (
    forecast_origins,
    recursive_baselines,
    recursive_forecast,
    revise_outlook,
)
from retailcast.operators.revisions import get_latest_messages
from retailcast.operators.rollup import daily_drivers, daily_sales
from retailcast.operators.scoring import leaderboard
from retailcast.plans.comparisons import BOOSTING_MODELS
from retailcast.plans.inputs import load_daily_reports, load_store_features
from retailcast.runtime import checkpoint
from retailcast.settings import HORIZON, Boosting
from retailcast.sources.keyed_table import upsert_forecasts
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.tables import read_table

_FORECAST_KEY_COLUMNS = (STORE, "step_no", "forecast_date")


def store_recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Forecast the next 30 days for each store and upsert the results by store and date."""
    history = checkpoint(load_store_features(spark, data_dir))
    model = fit_pooled(history, settings=boosting)
    origins = model.with_scale(forecast_origins(history, STORE_KEYS))
    forecasts = recursive_forecast(origins, STORE_KEYS, model.predict)
    output_df = forecasts.select(*_FORECAST_KEY_COLUMNS, "forecast", *HISTORY_FEATURES)
    return upsert_forecasts(
        output_df, OutputFolder.at(spark, output_dir), STORE_KEYS, "forecast_date"
    )


def store_planned_forecast(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Forecast each store's next 30 days using its promotion plan and the holiday calendar."""
    plans = read_table(spark, data_dir, "driver_plan")
    holidays = read_table(spark, data_dir, "holiday_calendar")
    history = checkpoint(load_store_features(spark, data_dir))
    default_origins = forecast_origins(history, STORE_KEYS)
    origins = revise_outlook(
        default_origins, STORE_KEYS, lambda df: apply_plans(df, plans, holidays)
    )
    model = fit_pooled(history, settings=boosting)
    return recursive_forecast(model.with_scale(origins), STORE_KEYS, model.predict)


def recursive_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Backtest the recursive forecast on the last 30 days and write error metrics per step.

    The seasonal naive baseline repeats the last week of training data, so it uses no more
    information than the model.
    """
    output = OutputFolder.at(spark, output_dir)
    reports = load_daily_reports(spark, data_dir)
    cutoff_date = F.date_sub(F.lit(latest_date(reports)).cast("date"), HORIZON)
    train_df = daily_drivers(reports.filter(F.col(DATE) <= cutoff_date), STORE_KEYS)
    history = checkpoint(feature_matrix(train_df, STORE_KEYS))

    model = fit_pooled(history, settings=boosting)
    origins = forecast_origins(history, STORE_KEYS).filter(
        F.col("last_date") == cutoff_date
    )
    forecasts = recursive_forecast(model.with_scale(origins), STORE_KEYS, model.predict)
    baselines = recursive_baselines(history, STORE_KEYS)
    actuals = daily_sales(
        reports.filter(F.col(DATE) > cutoff_date), STORE_KEYS
    ).withColumnsRenamed({DATE: "forecast_date", SALES: "actual"})
    joined_df = forecasts.join(baselines, list(_FORECAST_KEY_COLUMNS)).join(
        actuals, [STORE, "forecast_date"], "left"
    )
    baseline = F.col(SEASONAL_NAIVE).alias("baseline")
    result = output.write(
        RESULT, joined_df.select(*_FORECAST_KEY_COLUMNS, "actual", baseline, "forecast")
    )
    output.write("scores", leaderboard(result, ["step_no"], BOOSTING_MODELS))
    return result


def train_and_save(
    reports: DataFrame, model_path: str, boosting: Boosting = Boosting()
) -> None:
    """Train the pooled model on all reports, save it and verify predictions match on reload."""
    spark = reports.sparkSession
    history = checkpoint(feature_matrix(daily_drivers(reports, STORE_KEYS), STORE_KEYS))
    model = fit_pooled(history, settings=boosting)
    model.save(spark, model_path)
    predictions = PooledModel.load(spark, model_path).predict(
        model.predict(history), "reloaded"
    )
    if predictions.filter(~F.col("forecast").eqNullSafe(F.col("reloaded"))).count():
        raise RuntimeError(
            f"The model saved at {model_path} does not predict like the trained one"
        )


def score_new_days(reports: DataFrame, feed: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to score the days in ``feed`` after the latest date in ``reports``."""
    is_new = F.col(DATE) > F.lit(latest_date(reports)).cast("date")
    new_days = daily_drivers(get_latest_messages(feed.filter(is_new)), STORE_KEYS)
    series = new_days.unionByName(
        daily_sales(reports, STORE_KEYS), allowMissingColumns=True
    )
    features = with_baseline(
        with_history_features(series, STORE_KEYS), STORE_KEYS
    ).filter(is_new)
    predictions = PooledModel.load(reports.sparkSession, model_path).predict(features)
    return predictions.select(*STORE_DAY_KEYS, "actual", "baseline", "forecast")


def saved_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Save a new version of the pooled model, then reload it to score newly reported days."""
    output = OutputFolder.at(spark, output_dir)
    reports = load_daily_reports(spark, data_dir)
    model_path = output.path(f"models/{uuid.uuid4().hex}")
    train_and_save(reports, model_path, boosting)
    feed = read_table(spark, data_dir, "store_daily_feed")
    return upsert_forecasts(
        score_new_days(reports, feed, model_path), output, STORE_KEYS, DATE
    )
