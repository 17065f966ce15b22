"""Prepare per-store time series for modelling: features, splits and future drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import STORE_KEYS, SALES, STORE_DAY_KEYS
from retailcast.functions.history import next_day_features
from retailcast.operators.backtest import get_fold_boundaries
from retailcast.operators.calendar import densify_store_series
from retailcast.operators.features import with_differences, with_moving_averages
from retailcast.operators.imputation import impute_drivers
from retailcast.operators.planning import planned_drivers
from retailcast.operators.recursive import projected_drivers, collect_series_tails
from retailcast.operators.splits import with_holdout
from retailcast.plans.inputs import (
    load_daily_reports,
    load_store_features,
    load_store_sales,
)
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.tables import read_table


def store_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store sales with the 17 tree model features, excluding days missing any."""
    return load_store_features(spark, data_dir)


def driver_imputation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each store-day's missing drivers from its region, the chain or the store's history."""
    stores = read_table(spark, data_dir, "dim_store")
    imputed_df = impute_drivers(load_daily_reports(spark, data_dir), stores)
    return OutputFolder.at(spark, output_dir).write(RESULT, imputed_df)


def store_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales with one-week and four-week moving averages."""
    return with_moving_averages(load_store_sales(spark, data_dir), STORE_KEYS)


def store_sales_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's day-over-day and week-over-week sales differences."""
    return with_differences(load_store_sales(spark, data_dir), STORE_KEYS).filter(
        F.isnotnull("diff_1")
    )


def store_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in each store's series so that lags stay aligned by weekday."""
    return densify_store_series(load_daily_reports(spark, data_dir))


def store_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each store's last 90 days as 'test' and all earlier days as 'train'."""
    split_name = F.when(F.col("is_test"), "test").otherwise("train")
    return with_holdout(load_store_sales(spark, data_dir), STORE_KEYS).select(
        *STORE_DAY_KEYS,
        F.col("row_no").cast("bigint"),
        SALES,
        split_name.alias("split_name")
    )


def store_walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test date ranges of each store's six walk-forward folds."""
    return get_fold_boundaries(load_store_features(spark, data_dir), STORE_KEYS)


def store_tail_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's last four weeks of sales and the next-day features derived from them."""
    tails = collect_series_tails(
        load_store_features(spark, data_dir), STORE_KEYS, [SALES]
    )
    features = tails.withColumns(next_day_features(F.col(SALES)))
    return features.withColumnRenamed(SALES, "recent_sales")


def store_future_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each store's drivers for the next 30 days from its last week of data."""
    return projected_drivers(load_store_features(spark, data_dir), STORE_KEYS)


def store_planned_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's next 30 days with planned promotions, marketing and calendar holidays."""
    return planned_drivers(
        load_daily_reports(spark, data_dir),
        read_table(spark, data_dir, "driver_plan"),
        read_table(spark, data_dir, "holiday_calendar"),
    )
