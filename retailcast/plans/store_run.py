"""Run per-store holdout evaluation, backtesting and forecasting on a directory of CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import DATE, STORE_KEYS, STORE
from retailcast.operators.backtest import walk_forward_backtest
from retailcast.operators.baselines import with_baseline
from retailcast.operators.features import feature_matrix
from retailcast.operators.pooled_trees import TrainingSet, fit_pooled
from retailcast.operators.recursive import forecast_origins, recursive_forecast
from retailcast.operators.rollup import daily_drivers
from retailcast.operators.scoring import leaderboard
from retailcast.operators.splits import trailing_period
from retailcast.plans.comparisons import BOOSTING_MODELS
from retailcast.plans.inputs import restore_exports
from retailcast.runtime import checkpoint, run_in_parallel
from retailcast.settings import HOLDOUT, HORIZON, N_FOLDS, Boosting
from retailcast.sources import exports
from retailcast.sources.outputs import RESULT, OutputFolder


def _backtest(
    features: DataFrame, n_windows: int, fold_size: int, boosting: Boosting
) -> DataFrame:
    folds = features.withColumn(
        "fold_no", trailing_period(features, n_windows, fold_size)
    )
    return walk_forward_backtest(
        folds, TrainingSet.of(folds, period=F.col("fold_no")), n_windows, boosting
    )


def _forecast_horizon(
    features: DataFrame, horizon: int, boosting: Boosting
) -> DataFrame:
    model = fit_pooled(features, settings=boosting)
    origins = model.with_scale(forecast_origins(features, STORE_KEYS, horizon=horizon))
    forecasts = recursive_forecast(origins, STORE_KEYS, model.predict)
    return forecasts.select(STORE, F.col("forecast_date").alias(DATE), "forecast")


def run_store_exports(
    export_dir: str,
    output: OutputFolder,
    holdout: int = HOLDOUT,
    horizon: int = HORIZON,
    n_windows: int = N_FOLDS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Evaluate the pooled boosted model on exported reports and forecast ``horizon`` days ahead.

    Store IDs are kept as strings in ``store_code``. ``stage_name`` is 'holdout', 'Window_<n>' for
    each backtest window of ``horizon`` dates, 'future', or 'too_short' for a store with
    insufficient history to forecast. Also writes the ``scores`` and ``future_forecasts`` tables.
    """
    parsed_df = exports.parse_lines(
        exports.read_lines(output.spark.read, export_dir), store_codes=True
    )
    daily_df = checkpoint(daily_drivers(exports.accepted_rows(parsed_df), STORE_KEYS))
    features = checkpoint(
        with_baseline(feature_matrix(daily_df, STORE_KEYS), STORE_KEYS)
    )
    holdout_df, backtest_df, future_df = run_in_parallel(
        output.spark,
        lambda: _backtest(features, 1, holdout, boosting),
        lambda: _backtest(features, n_windows, horizon, boosting),
        lambda: _forecast_horizon(features, horizon, boosting),
    )
    latest_dates = daily_df.groupBy(STORE).agg(F.max(DATE).alias(DATE))
    stages = [
        holdout_df.withColumn("stage_name", F.lit("holdout")),
        backtest_df.withColumn("stage_name", F.format_string("Window_%d", "fold_no")),
        future_df.withColumn("stage_name", F.lit("future")),
        latest_dates.join(future_df, STORE, "left_anti").withColumn(
            "stage_name", F.lit("too_short")
        ),
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stages
    ).select(
        F.col(STORE).alias("store_code"),
        "stage_name",
        DATE,
        "actual",
        "baseline",
        "forecast",
    )
    result = output.write(RESULT, combined_df)
    output.write_all(
        scores=leaderboard(
            result.dropna(), ["store_code", "stage_name"], BOOSTING_MODELS
        ),
        future_forecasts=result.filter("stage_name = 'future'").drop(
            "actual", "baseline"
        ),
    )
    return result


def csv_store_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Evaluate and forecast each store from archived exports, with periods sized for a quarter."""
    export_dir = restore_exports(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    return run_store_exports(
        export_dir, output, holdout=21, horizon=7, n_windows=2, boosting=boosting
    )
