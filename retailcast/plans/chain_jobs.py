"""Standalone jobs for each stage of the chain workflow."""

from pyspark.sql import DataFrame, SparkSession

from retailcast.plans import chain_stages
from retailcast.plans.chain_history import ChainHistory
from retailcast.settings import ChainSettings
from retailcast.sources.outputs import OutputFolder


def _run_stage(
    stage: chain_stages.Stage,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    return stage(
        ChainHistory.load(spark, data_dir, settings), OutputFolder.at(spark, output_dir)
    )


def data_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the reports' shape, dates, keys, missing values and sales before any modelling."""
    return _run_stage(chain_stages.write_audit, spark, data_dir, output_dir)


def sales_overview_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise daily chain sales and profile them by weekday, month, holiday and store."""
    return _run_stage(chain_stages.write_overview, spark, data_dir, output_dir)


def series_diagnostics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse chain sales for trend, weekly seasonality, autocorrelation and stationarity."""
    return _run_stage(chain_stages.write_diagnostics, spark, data_dir, output_dir)


def baseline_leaderboard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Rank three baseline forecasts of chain sales as a benchmark for the other models."""
    return _run_stage(
        chain_stages.write_baseline_leaderboard, spark, data_dir, output_dir, settings
    )


def sarima_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Select the best of 144 seasonal ARIMA orders for chain sales and forecast the holdout."""
    return _run_stage(
        chain_stages.write_sarima_search, spark, data_dir, output_dir, settings
    )


def sarimax_drivers_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Forecast the chain's holdout using SARIMAX with promotion, weather and holiday regressors."""
    return _run_stage(
        chain_stages.write_sarimax_forecast, spark, data_dir, output_dir, settings
    )


def tree_models_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Forecast the chain's holdout one day ahead with a random forest and with boosted trees."""
    return _run_stage(
        chain_stages.write_tree_forecasts, spark, data_dir, output_dir, settings
    )


def walk_forward_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Backtest boosted trees against the baseline over six walk-forward folds."""
    return _run_stage(
        chain_stages.write_walk_forward, spark, data_dir, output_dir, settings
    )


def future_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Forecast the chain's next 30 days recursively, using each prediction in later features."""
    return _run_stage(
        chain_stages.write_future_forecast, spark, data_dir, output_dir, settings
    )
