"""Input loaders shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from retailcast.columns import STORE_KEYS
from retailcast.operators.features import feature_matrix
from retailcast.operators.rollup import daily_drivers, daily_sales
from retailcast.runtime import new_scratch_path
from retailcast.sources.exports import restore_files
from retailcast.sources.tables import read_reports, read_table, reports_path


def load_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily store reports from ``data_dir``."""
    return read_reports(spark, reports_path(spark, data_dir))


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a scratch directory and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    restore_files(read_table(spark, data_dir, "store_daily_csv"), export_dir)
    return export_dir


def load_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily sales per store."""
    return daily_sales(load_daily_reports(spark, data_dir), STORE_KEYS)


def load_store_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily sales, drivers and calendar fields per store."""
    return daily_drivers(load_daily_reports(spark, data_dir), STORE_KEYS)


def load_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily sales and the 17 model features per store, dropping incomplete rows."""
    return feature_matrix(load_store_drivers(spark, data_dir), STORE_KEYS)
