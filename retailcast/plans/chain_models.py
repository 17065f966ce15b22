"""Inspect and compare the chain-level forecasting models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS, DATE
from retailcast.operators import backtest, sarima
from retailcast.operators.baselines import (
    SEASONAL_NAIVE,
    SIMPLE_MODELS,
    simple_holdout_forecasts,
)
from retailcast.operators.scoring import (
    STANDARD_METRICS,
    leaderboard,
    rank_by_mae,
    score,
)
from retailcast.plans.chain_history import ChainHistory
from retailcast.plans.comparisons import SARIMA_MODELS, SARIMAX_MODELS, TREE_MODELS
from retailcast.runtime import run_in_parallel
from retailcast.sources.tables import read_table

# These models forecast the entire holdout from the training cutoff. All others forecast one step
# ahead, using actual sales up to the previous day.
MULTI_STEP_MODELS = ("sarima", "sarimax")


def sarima_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likelihood and AIC of all 144 SARIMA orders on chain sales, flagging the best."""
    return sarima.search_report(
        ChainHistory.load(spark, data_dir).sarima_fits, CHAIN_KEYS
    )


def sarimax_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest chain-level SARIMAX parameters to identify the main sales drivers."""
    return sarima.largest_parameters(
        ChainHistory.load(spark, data_dir).sarimax_fit, CHAIN_KEYS
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of the chain-level random forest."""
    return ChainHistory.load(spark, data_dir).forest.importances(spark)


def sarima_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors of the best SARIMA order and the seasonal naive baseline."""
    return leaderboard(
        ChainHistory.load(spark, data_dir).sarima_forecasts(), CHAIN_KEYS, SARIMA_MODELS
    )


def sarimax_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors of the SARIMAX model and the seasonal naive baseline."""
    forecasts = ChainHistory.load(spark, data_dir).sarimax_forecasts()
    return leaderboard(forecasts, CHAIN_KEYS, SARIMAX_MODELS)


def ml_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors of both tree models and the seasonal naive baseline."""
    return leaderboard(
        ChainHistory.load(spark, data_dir).tree_forecasts(), CHAIN_KEYS, TREE_MODELS
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gradient boosting and seasonal naive on each of the six chain-level folds."""
    forecasts = ChainHistory.load(spark, data_dir).walk_forward_forecasts()
    return backtest.score_folds(
        forecasts, CHAIN_KEYS, backtest.FORECAST_COLUMNS_BY_PREFIX
    )


def walk_forward_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the gradient boosting and seasonal naive errors over the six chain-level folds."""
    return backtest.average_over_folds(
        walk_forward_backtest(spark, data_dir), CHAIN_KEYS
    )


def chain_holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 days of chain sales using the holiday calendar."""
    holidays = read_table(spark, data_dir, "holiday_calendar")
    return ChainHistory.load(spark, data_dir).future_forecasts(holidays)


def all_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all seven chain-level models on the same holdout, labeled one-step or multi-step."""
    chain = ChainHistory.load(spark, data_dir)
    baseline_df = simple_holdout_forecasts(chain.drivers, CHAIN_KEYS)
    tree_df, sarima_df, sarimax_df = run_in_parallel(
        spark, chain.tree_forecasts, chain.sarima_forecasts, chain.sarimax_forecasts
    )
    forecasts = (
        baseline_df.join(tree_df.drop("actual", "baseline"), DATE)
        .join(sarima_df.select(DATE, F.col("forecast").alias("sarima")), DATE)
        .join(sarimax_df.select(DATE, F.col("forecast").alias("sarimax")), DATE)
    )
    models = TREE_MODELS | {name: name for name in (*SIMPLE_MODELS, *MULTI_STEP_MODELS)}
    model_name = F.col("model_name")
    horizon_kind = F.when(model_name.isin(*MULTI_STEP_MODELS), "multi_step").otherwise(
        "one_step"
    )
    baseline_mae = F.max(F.when(model_name == SEASONAL_NAIVE, F.col("mae"))).over(
        Window.partitionBy()
    )
    scores = score(forecasts, CHAIN_KEYS, models).select(
        model_name,
        horizon_kind.alias("horizon_kind"),
        "n_scored",
        *STANDARD_METRICS,
        baseline_mae.alias("baseline_mae"),
    )
    return rank_by_mae(scores, CHAIN_KEYS, decimals=None)
