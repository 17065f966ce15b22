"""Sales patterns by calendar period, store and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import STORE_KEYS, REPORTED_SALES, STORE
from retailcast.operators import profiles
from retailcast.operators.describe import describe
from retailcast.operators.rollup import roll_up_by_region
from retailcast.plans.inputs import load_daily_reports
from retailcast.sources.tables import read_table


def _sales_by(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    return profiles.aggregate_sales_by_dimension(
        load_daily_reports(spark, data_dir), dimension
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean store sales by day of week."""
    return profiles.by_weekday(_sales_by(spark, data_dir, "weekday_num"))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean store sales by month of year."""
    return profiles.by_month(_sales_by(spark, data_dir, "month_num"))


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean store sales and units on holidays and non-holidays."""
    return profiles.by_holiday(_sales_by(spark, data_dir, "is_holiday"))


def store_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by mean daily sales and report their volatility."""
    return profiles.rank_stores(_sales_by(spark, data_dir, STORE))


def top_bottom_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five stores by mean daily sales."""
    return profiles.top_and_bottom_stores(_sales_by(spark, data_dir, STORE))


def sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for reported sales across all stores, with exact quartiles."""
    return describe(load_daily_reports(spark, data_dir), REPORTED_SALES)


def store_sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for reported sales per store, with exact quartiles."""
    reports = load_daily_reports(spark, data_dir).filter(F.isnotnull(STORE))
    return describe(reports, REPORTED_SALES, STORE_KEYS)


def region_daily_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales and drivers by region. Regions sum to the chain total on each date."""
    return roll_up_by_region(
        load_daily_reports(spark, data_dir), read_table(spark, data_dir, "dim_store")
    )
