"""Store-level diagnostics: seasonality, stationarity, autocorrelation and driver effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import DATE, STORE_KEYS
from retailcast.operators import decomposition
from retailcast.operators.calendar import with_holidays
from retailcast.operators.correlation import autocorrelation, partial_autocorrelation
from retailcast.operators.features import regressor_matrix
from retailcast.operators.regression import driver_effects
from retailcast.operators.stationarity import CRITICAL_VALUES, stationarity_tests
from retailcast.plans.inputs import load_store_drivers, load_store_sales
from retailcast.settings import SEASONAL_PERIOD
from retailcast.sources.tables import read_table


def store_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into additive trend, weekly seasonality and residual."""
    return decomposition.additive_decomposition(
        load_store_sales(spark, data_dir), STORE_KEYS
    )


def store_multiplicative_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into multiplicative trend, weekly seasonality and residual."""
    return decomposition.multiplicative_decomposition(
        load_store_sales(spark, data_dir), STORE_KEYS
    )


def store_seasonal_amplitude_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each store's weekly amplitude grows with its level, to choose a decomposition."""
    return decomposition.seasonal_amplitude(
        load_store_sales(spark, data_dir), STORE_KEYS
    )


def store_residual_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each store's decomposition residuals and flag those on holidays."""
    outliers = decomposition.detect_residual_outliers(
        load_store_sales(spark, data_dir), STORE_KEYS
    )
    flagged_outliers = with_holidays(
        outliers, read_table(spark, data_dir, "holiday_calendar"), DATE
    )
    return flagged_outliers.select(
        *outliers.columns, (F.col("is_holiday") == 1).alias("on_holiday")
    )


def store_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each store's sales."""
    return stationarity_tests(load_store_sales(spark, data_dir), STORE_KEYS).drop(
        "diff_lag"
    )


def store_adf_differenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the first and weekly seasonal differences of each store's sales for stationarity."""
    results = stationarity_tests(
        load_store_sales(spark, data_dir), STORE_KEYS, diff_lags=(1, SEASONAL_PERIOD)
    )
    return results.drop(*CRITICAL_VALUES)


def store_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each store's sales up to lag 60, with a 95% confidence band."""
    return autocorrelation(load_store_sales(spark, data_dir), STORE_KEYS)


def store_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of each store's sales up to lag 60, with a 95% confidence band."""
    return partial_autocorrelation(load_store_sales(spark, data_dir), STORE_KEYS)


def store_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of drivers, holidays and weekdays on each store's sales."""
    return driver_effects(
        regressor_matrix(load_store_drivers(spark, data_dir), STORE_KEYS), STORE_KEYS
    )
