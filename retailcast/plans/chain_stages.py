"""The nine stages of the chain-level pipeline, from audit to future forecast.

Each stage writes its main table as ``result``, plus any supporting tables, and returns the main one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS, SALES, UNITS
from retailcast.operators import audit, backtest, profiles, sarima
from retailcast.operators.baselines import simple_leaderboard
from retailcast.operators.correlation import autocorrelation, partial_autocorrelation
from retailcast.operators.decomposition import additive_decomposition
from retailcast.operators.describe import describe_measures
from retailcast.operators.features import with_differences, with_moving_averages
from retailcast.operators.rollup import daily_summary
from retailcast.operators.scoring import leaderboard
from retailcast.plans.chain_history import ChainHistory
from retailcast.plans.comparisons import SARIMA_MODELS, SARIMAX_MODELS, TREE_MODELS
from retailcast.runtime import checkpoint, run_in_parallel
from retailcast.sources.outputs import RESULT, OutputFolder

DESCRIBED_MEASURES = (SALES, UNITS, "avg_discount_pct")

Stage = Callable[[ChainHistory, OutputFolder], DataFrame]


def write_audit(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the audit report and, if the input needed casting, the values that failed to cast."""
    tables = {RESULT: audit.audit_report(chain.all_columns)}
    if chain.unreadable_values is not None:
        tables["unreadable_values"] = chain.unreadable_values
    return out.write_all(**tables)[RESULT]


def write_overview(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the daily summary with moving averages, statistics, and seasonal and store profiles."""
    summary, sales_by_dimension = run_in_parallel(
        out.spark,
        lambda: checkpoint(daily_summary(chain.reports, CHAIN_KEYS)),
        lambda: checkpoint(
            profiles.aggregate_sales_by_dimension(chain.reports, *profiles.DIMENSIONS)
        ),
    )
    return out.write_all(
        result=with_moving_averages(summary, CHAIN_KEYS),
        statistics=describe_measures(summary, CHAIN_KEYS, DESCRIBED_MEASURES),
        date_count=audit.table_profile(summary).select(
            "distinct_dates", "first_date", "last_date"
        ),
        null_counts=audit.null_counts(summary),
        weekday_profile=profiles.by_weekday(sales_by_dimension),
        monthly_profile=profiles.by_month(sales_by_dimension),
        holiday_impact=profiles.by_holiday(sales_by_dimension),
        top_bottom_stores=profiles.top_and_bottom_stores(sales_by_dimension),
    )[RESULT]


def write_diagnostics(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write stationarity tests, the weekly decomposition, ACF, PACF and the differenced series."""
    differences = with_differences(chain.sales, CHAIN_KEYS, lags=[1])
    return out.write_all(
        result=chain.stationarity(),
        decomposition=additive_decomposition(chain.sales, CHAIN_KEYS),
        acf=autocorrelation(chain.sales, CHAIN_KEYS),
        pacf=partial_autocorrelation(chain.sales, CHAIN_KEYS),
        differences=differences.filter(F.isnotnull("diff_1")),
    )[RESULT]


def write_baseline_leaderboard(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the holdout leaderboard for the three baseline models."""
    return out.write(
        RESULT,
        simple_leaderboard(chain.sales, CHAIN_KEYS, holdout=chain.settings.holdout),
    )


def write_sarima_search(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the best SARIMA order, its holdout forecast and its scores against the baseline."""
    forecasts = chain.sarima_forecasts()
    return out.write_all(
        result=forecasts,
        best_order=sarima.select_best_fits(chain.sarima_fits, CHAIN_KEYS).select(
            *sarima.FIT_SUMMARY
        ),
        scores=leaderboard(forecasts, CHAIN_KEYS, SARIMA_MODELS),
    )[RESULT]


def write_sarimax_forecast(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the SARIMAX model's holdout forecast, error metrics and largest parameters."""
    forecasts = chain.sarimax_forecasts()
    return out.write_all(
        result=forecasts,
        scores=leaderboard(forecasts, CHAIN_KEYS, SARIMAX_MODELS),
        top_parameters=sarima.largest_parameters(chain.sarimax_fit, CHAIN_KEYS),
    )[RESULT]


def write_tree_forecasts(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write both tree models' holdout forecasts and scores, and random forest importances."""
    forecasts = out.write(RESULT, chain.tree_forecasts())
    out.write_all(
        scores=leaderboard(forecasts, CHAIN_KEYS, TREE_MODELS),
        feature_importance=chain.forest.importances(out.spark),
    )
    return forecasts


def write_walk_forward(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the backtest forecasts with per-fold and average error metrics."""
    forecasts = out.write(RESULT, chain.walk_forward_forecasts())
    scores = backtest.score_folds(
        forecasts, CHAIN_KEYS, backtest.FORECAST_COLUMNS_BY_PREFIX
    )
    out.write_all(
        window_scores=scores,
        average_scores=backtest.average_over_folds(scores, CHAIN_KEYS),
    )
    return forecasts


def write_future_forecast(chain: ChainHistory, out: OutputFolder) -> DataFrame:
    """Write the forecast for each future date, along with its input features."""
    return out.write(RESULT, chain.future_forecasts())


STAGES: dict[str, Stage] = {
    "data_audit_job": write_audit,
    "sales_overview_job": write_overview,
    "series_diagnostics_job": write_diagnostics,
    "baseline_leaderboard_job": write_baseline_leaderboard,
    "sarima_search_job": write_sarima_search,
    "sarimax_drivers_job": write_sarimax_forecast,
    "tree_models_job": write_tree_forecasts,
    "walk_forward_job": write_walk_forward,
    "future_forecast_job": write_future_forecast,
}
