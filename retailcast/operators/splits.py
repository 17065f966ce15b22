"""Time-based train/test splits. Training rows always precede test rows to prevent leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, Keys
from retailcast.functions.windows import (
    series_row_number,
    count_following_rows,
    series_length,
)
from retailcast.settings import FOLD_SIZE, HOLDOUT, N_FOLDS


def with_holdout(
    series: DataFrame, keys: Keys, holdout_size: int = HOLDOUT, min_train: int = 0
) -> DataFrame:
    """Flag each series' last ``holdout_size`` rows as ``is_test``, and number them by ``step_no``.

    Also adds ``row_no``. Series left with fewer than ``min_train`` training rows are dropped.
    """
    n_train = F.greatest(series_length(keys) - holdout_size, F.lit(0))
    numbered_df = series.withColumns(
        {"row_no": series_row_number(keys), "_n_train": n_train}
    )
    step = F.col("row_no") - F.col("_n_train")
    return (
        numbered_df.filter(F.col("_n_train") >= min_train)
        .withColumns({"is_test": step > 0, "step_no": F.when(step > 0, step)})
        .drop("_n_train")
    )


def with_test_fold(
    series: DataFrame,
    keys: Keys,
    n_folds: int = N_FOLDS,
    fold_size: int = FOLD_SIZE,
    min_train: int = 0,
) -> DataFrame:
    """Add ``fold_no``, each row's walk-forward test fold, and the fold's ``n_train``.

    Folds are counted back from the end of each series, so the last is always ``n_folds``. Rows
    before the first fold, or in folds with under ``min_train`` training rows, get a null
    ``fold_no``.
    """
    counted_df = series.withColumns(
        {"_after": count_following_rows(keys), "_length": series_length(keys)}
    )
    n_later_folds = F.floor(F.col("_after") / fold_size)
    n_train = F.greatest(F.col("_length") - (n_later_folds + 1) * fold_size, F.lit(0))
    is_test = (n_later_folds < n_folds) & (n_train >= min_train)
    return counted_df.withColumns(
        {
            "fold_no": F.when(is_test, n_folds - n_later_folds).cast("int"),
            "n_train": F.when(is_test, n_train),
        }
    ).drop("_after", "_length")


def trailing_period(df: DataFrame, n_periods: int, period_size: int) -> Column:
    """Build an expression that buckets the latest distinct dates into periods shared by all series.

    The last ``period_size`` dates are period ``n_periods``, earlier periods count down from there,
    and dates before period 1 get 0. Only the dates within the periods are collected to the driver.
    """
    latest_dates = (
        df.select(DATE).distinct().orderBy(F.desc(DATE)).take(n_periods * period_size)
    )
    period = F.lit(0)
    for period_no in range(1, n_periods + 1):
        if trailing_dates := latest_dates[: (n_periods - period_no + 1) * period_size]:
            period = F.when(
                F.col(DATE) >= F.lit(trailing_dates[-1][DATE]), period_no
            ).otherwise(period)
    return period
