"""Chain-level history and fitted models, computed lazily and cached."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS, DATE, FEATURES, REGRESSORS
from retailcast.operators import sarima
from retailcast.operators.backtest import walk_forward_backtest
from retailcast.operators.baselines import holdout_rows, with_baseline
from retailcast.operators.calendar import with_holidays
from retailcast.operators.features import feature_matrix, regressor_matrix
from retailcast.operators.pooled_trees import ModelInputs, PooledModel, TrainingSet
from retailcast.operators.recursive import (
    forecast_origins,
    recursive_forecast,
    revise_outlook,
)
from retailcast.operators.rollup import daily_drivers, daily_sales
from retailcast.operators.scoring import join_forecast_paths
from retailcast.operators.splits import with_holdout, with_test_fold
from retailcast.operators.stationarity import stationarity_tests
from retailcast.runtime import checkpoint, run_in_parallel
from retailcast.settings import ChainSettings
from retailcast.sources.tables import (
    read_raw_reports,
    infer_report_schema,
    reports_path,
    cast_report_columns,
    unreadable_values,
)

CHAIN_INPUTS = ModelInputs(scaled_by=CHAIN_KEYS)
# The chain has one row per day regardless of store count, so a fixed partition count is enough.
CHAIN_PARTITIONS = 2


def _build_training_set(df: DataFrame, period: Column | None = None) -> TrainingSet:
    return TrainingSet.of(df, CHAIN_INPUTS, period, n_partitions=CHAIN_PARTITIONS)


class ChainHistory:
    """Daily reports and the chain-level datasets and models derived from them.

    Aggregating the reports is the only step whose cost grows with the number of stores, so its
    result is checkpointed and shared by all jobs that use the same instance.
    """

    def __init__(
        self, raw_reports: DataFrame, settings: ChainSettings = ChainSettings()
    ):
        self.spark = raw_reports.sparkSession
        self.settings = settings
        schema = infer_report_schema(raw_reports)
        self.all_columns = cast_report_columns(raw_reports, schema)
        self.reports = self.all_columns.select(*schema.names)
        self.unreadable_values = unreadable_values(raw_reports, schema)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: ChainSettings = ChainSettings(),
    ) -> "ChainHistory":
        """Load the daily reports from ``data_dir``."""
        return cls(read_raw_reports(spark, reports_path(spark, data_dir)), settings)

    def _split(self, series: DataFrame) -> DataFrame:
        return with_holdout(series, CHAIN_KEYS, self.settings.holdout)

    @cached_property
    def sales(self) -> DataFrame:
        """Daily sales."""
        return checkpoint(daily_sales(self.reports, CHAIN_KEYS))

    @cached_property
    def drivers(self) -> DataFrame:
        """Daily sales with drivers and calendar fields."""
        return checkpoint(daily_drivers(self.reports, CHAIN_KEYS))

    @cached_property
    def features(self) -> DataFrame:
        """Sales and tree model features for the days usable in modelling."""
        return checkpoint(feature_matrix(self.drivers, CHAIN_KEYS))

    @cached_property
    def sarima_fits(self) -> DataFrame:
        """Every candidate seasonal ARIMA order, fitted on the training split."""
        return checkpoint(sarima.fit_orders(self._split(self.sales), CHAIN_KEYS))

    @cached_property
    def sarimax_fit(self) -> DataFrame:
        """The regression on drivers with seasonal ARIMA errors, fitted on the training split."""
        split_df = self._split(regressor_matrix(self.drivers, CHAIN_KEYS))
        return checkpoint(
            sarima.fit_orders(split_df, CHAIN_KEYS, [sarima.SARIMAX_ORDER], REGRESSORS)
        )

    @cached_property
    def _before_holdout(self) -> TrainingSet:
        return _build_training_set(self._split(self.features).filter(~F.col("is_test")))

    @cached_property
    def forest(self) -> PooledModel:
        """The random forest, fitted on the training split of ``features``."""
        return self._before_holdout.fit(self.settings.forest)

    def stationarity(self) -> DataFrame:
        """Run unit root tests on sales for each ``series_form``: 'level' and 'first_difference'."""
        adf_results = stationarity_tests(self.sales, CHAIN_KEYS, diff_lags=(0, 1))
        series_form = F.when(F.col("diff_lag") == 0, "level").otherwise(
            "first_difference"
        )
        return adf_results.select(series_form.alias("series_form"), "*").drop(
            "diff_lag"
        )

    def sarima_forecasts(self) -> DataFrame:
        """Forecast the holdout from the last training day, using the order with the lowest AIC."""
        best_fit = sarima.select_best_fits(self.sarima_fits, CHAIN_KEYS)
        holdout_df = holdout_rows(self._split(self.sales), CHAIN_KEYS)
        forecasts = join_forecast_paths(
            holdout_df, best_fit, CHAIN_KEYS, ["model_order", "aic"]
        )
        return forecasts.withColumnRenamed("model_order", "best_order")

    def sarimax_forecasts(self) -> DataFrame:
        """Forecast the holdout from the last training day, with actual drivers and masked sales."""
        holdout_df = holdout_rows(self._split(self.drivers), CHAIN_KEYS)
        return join_forecast_paths(holdout_df, self.sarimax_fit, CHAIN_KEYS, ["aic"])

    def tree_forecasts(self) -> DataFrame:
        """Forecast the holdout one day ahead with the random forest and with boosted trees."""
        training_set = self._before_holdout
        forest, boosting = run_in_parallel(
            self.spark,
            lambda: self.forest,
            lambda: training_set.fit(self.settings.boosting),
        )
        holdout_df = with_baseline(self._split(self.features), CHAIN_KEYS).filter(
            "is_test"
        )
        forecasts = boosting.predict(
            forest.predict(holdout_df, "forest_forecast"), "boosting_forecast"
        )
        return forecasts.select(
            DATE, "actual", "baseline", "forest_forecast", "boosting_forecast"
        )

    def walk_forward_forecasts(self) -> DataFrame:
        """Forecast each walk-forward fold with boosted trees retrained on all earlier data."""
        n_folds = self.settings.n_folds
        fold_size = self.settings.fold_size
        folds_df = with_test_fold(
            with_baseline(self.features, CHAIN_KEYS), CHAIN_KEYS, n_folds, fold_size
        )
        training_set = _build_training_set(folds_df, F.zeroifnull("fold_no"))
        forecasts = walk_forward_backtest(
            folds_df, training_set, n_folds, self.settings.boosting
        )
        return forecasts.select(DATE, "fold_no", "actual", "baseline", "forecast")

    def future_forecasts(self, holidays: DataFrame | None = None) -> DataFrame:
        """Forecast future days recursively with boosted trees trained on the full history.

        Without a ``holidays`` calendar, all future days are assumed to be non-holidays.
        """
        origin = forecast_origins(
            self.features, CHAIN_KEYS, horizon=self.settings.horizon
        )
        if holidays is not None:
            origin = revise_outlook(
                origin,
                CHAIN_KEYS,
                lambda df: with_holidays(df, holidays, "forecast_date"),
            )
        model = _build_training_set(self.features).fit(self.settings.boosting)
        forecasts = recursive_forecast(origin, CHAIN_KEYS, model.predict)
        return forecasts.select("step_no", "forecast_date", "forecast", *FEATURES)
