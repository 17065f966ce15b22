"""Chain-level daily aggregates, feature matrices and time series diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS
from retailcast.operators import features
from retailcast.operators.correlation import autocorrelation, partial_autocorrelation
from retailcast.operators.decomposition import additive_decomposition
from retailcast.operators.describe import describe_measures
from retailcast.operators.recursive import projected_drivers
from retailcast.operators.rollup import daily_drivers, daily_sales, daily_summary
from retailcast.plans.chain_stages import DESCRIBED_MEASURES
from retailcast.plans.inputs import load_daily_reports


def chain_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net sales per date."""
    return daily_sales(load_daily_reports(spark, data_dir), CHAIN_KEYS)


def chain_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and units per date, with the main drivers and the holiday flag."""
    return daily_summary(load_daily_reports(spark, data_dir), CHAIN_KEYS)


def chain_daily_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per date, with all seven drivers and the calendar fields."""
    return daily_drivers(load_daily_reports(spark, data_dir), CHAIN_KEYS)


def chain_summary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the chain's daily sales, units and discount."""
    return describe_measures(
        chain_daily_summary(spark, data_dir), CHAIN_KEYS, DESCRIBED_MEASURES
    )


def chain_exog_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chain sales with the 14 numeric exogenous regressors for SARIMAX."""
    return features.regressor_matrix(chain_daily_drivers(spark, data_dir), CHAIN_KEYS)


def chain_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chain sales with the 17 tree model features, dropping incomplete rows."""
    return features.feature_matrix(chain_daily_drivers(spark, data_dir), CHAIN_KEYS)


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in chain sales since the previous trading day."""
    differences = features.with_differences(
        chain_daily_sales(spark, data_dir), CHAIN_KEYS, lags=[1]
    )
    return differences.filter(F.isnotnull("diff_1"))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose chain sales into additive trend, weekly seasonality and residual."""
    return additive_decomposition(chain_daily_sales(spark, data_dir), CHAIN_KEYS)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of chain sales up to lag 60, with a 95% confidence band."""
    return autocorrelation(chain_daily_sales(spark, data_dir), CHAIN_KEYS)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of chain sales up to lag 60, with a 95% confidence band."""
    return partial_autocorrelation(chain_daily_sales(spark, data_dir), CHAIN_KEYS)


def future_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected drivers and calendar fields for the 30-day chain forecast."""
    return projected_drivers(chain_feature_matrix(spark, data_dir), CHAIN_KEYS)
