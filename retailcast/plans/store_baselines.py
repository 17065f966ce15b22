"""Store-level forecasts that require no training: baselines and externally issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from retailcast.columns import STORE_KEYS
from retailcast.operators import backtest, baselines, issued
from retailcast.operators.recursive import recursive_baselines
from retailcast.plans.inputs import (
    load_daily_reports,
    load_store_features,
    load_store_sales,
)
from retailcast.sources.tables import read_table


def store_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three one-day-ahead baseline forecasts for each store's last 90 days."""
    return baselines.simple_holdout_forecasts(
        load_store_sales(spark, data_dir), STORE_KEYS
    )


def store_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three baseline models on each store's last 90 days."""
    return baselines.simple_leaderboard(load_store_sales(spark, data_dir), STORE_KEYS)


def baseline_error_by_store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score baselines in four store size buckets to see if small stores are harder to forecast."""
    errors = baselines.simple_errors_by_size(
        load_store_sales(spark, data_dir), STORE_KEYS
    )
    return errors.withColumnRenamed("n_series", "n_stores")


def store_walk_forward_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the seasonal naive baseline per store and walk-forward fold."""
    return backtest.score_baseline_folds(
        load_store_features(spark, data_dir), STORE_KEYS
    )


def store_walk_forward_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each store's seasonal naive errors over its walk-forward folds."""
    return backtest.average_over_folds(
        store_walk_forward_baseline(spark, data_dir), STORE_KEYS
    )


def store_recursive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each store's next 30 days with the three baseline models."""
    return recursive_baselines(load_store_sales(spark, data_dir), STORE_KEYS)


def issued_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's external forecasters by their error against actual sales."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return issued.forecaster_scorecard(forecasts, load_daily_reports(spark, data_dir))


def issued_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each external forecaster's skill against seasonal naive, by horizon in weeks."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return issued.skill_by_horizon(forecasts, load_daily_reports(spark, data_dir))
