"""Define, run and score walk-forward backtests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, Keys
from retailcast.functions.windows import series_window, series_lag
from retailcast.operators.baselines import with_baseline
from retailcast.operators.pooled_trees import TrainingSet
from retailcast.operators.scoring import error_metrics, score_common_rows
from retailcast.operators.splits import with_test_fold
from retailcast.runtime import map_in_parallel
from retailcast.settings import FOLD_SIZE, N_FOLDS, SEASONAL_PERIOD, Boosting

FORECAST_COLUMNS_BY_PREFIX = {"model_": "forecast", "baseline_": "baseline"}


def get_fold_boundaries(
    series_df: DataFrame, keys: Keys, n_folds: int = N_FOLDS, fold_size: int = FOLD_SIZE
) -> DataFrame:
    """Return train and test date ranges for each fold with at least a week of training data."""
    dates_df = series_df.withColumns(
        {
            "first": F.min(DATE).over(series_window(keys)),
            "previous": series_lag(DATE, 1, keys),
        }
    )
    return (
        with_test_fold(dates_df, keys, n_folds, fold_size, min_train=SEASONAL_PERIOD)
        .filter(F.isnotnull("fold_no"))
        .groupBy(*keys, "fold_no", "n_train")
        .agg(
            F.min("first").alias("train_start"),
            F.min("previous").alias("train_end"),
            F.min(DATE).alias("test_start"),
            F.max(DATE).alias("test_end"),
        )
    )


def walk_forward_backtest(
    df: DataFrame, training_set: TrainingSet, n_folds: int, boosting: Boosting
) -> DataFrame:
    """Forecast each ``fold_no`` with gradient-boosted trees retrained on the preceding periods.

    The folds share one encoded copy of the data and are fitted in parallel unless they are large.
    """

    def forecast_fold(fold_no: int) -> DataFrame:
        model = training_set.fit(boosting, before=fold_no)
        return model.predict(df.filter(F.col("fold_no") == fold_no))

    fold_forecasts = map_in_parallel(
        df.sparkSession, forecast_fold, range(1, n_folds + 1)
    )
    return reduce(DataFrame.unionByName, fold_forecasts)


def score_folds(
    test_df: DataFrame, keys: Keys, forecast_cols: Mapping[str, str]
) -> DataFrame:
    """Compute error metrics per series and fold.

    ``forecast_cols`` maps each metric name prefix to a forecast column.
    """
    metrics = [
        metric
        for prefix, column in forecast_cols.items()
        for metric in error_metrics(column, prefix=prefix)
    ]
    return score_common_rows(
        test_df, [*keys, "fold_no"], forecast_cols.values(), F.struct(*metrics)
    ).select(
        *keys,
        "fold_no",
        F.format_string("Window_%d", "fold_no").alias("window_name"),
        "errors.*",
    )


def score_baseline_folds(
    series_df: DataFrame, keys: Keys, n_folds: int = N_FOLDS, fold_size: int = FOLD_SIZE
) -> DataFrame:
    """Score the seasonal naive forecast on each fold defined by ``get_fold_boundaries``."""
    folds_df = with_test_fold(
        with_baseline(series_df, keys),
        keys,
        n_folds,
        fold_size,
        min_train=SEASONAL_PERIOD,
    )
    return score_folds(folds_df.filter(F.isnotnull("fold_no")), keys, {"": "baseline"})


def average_over_folds(scores_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the unweighted mean of each ``score_folds`` metric. Squared errors are not pooled."""
    metrics = [
        name
        for name in scores_df.columns
        if name not in (*keys, "fold_no", "window_name")
    ]
    return scores_df.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        *(F.avg(name).alias(f"avg_{name}") for name in metrics),
    )
