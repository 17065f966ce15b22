"""One-step-ahead baseline forecasts: naive, seasonal naive and rolling mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, SALES, Keys
from retailcast.functions.metrics import RANK_DECIMALS, mae
from retailcast.functions.missing import all_not_null
from retailcast.functions.windows import rolling, series_lag
from retailcast.operators.ranking import with_ntile
from retailcast.operators.scoring import STANDARD_METRICS, leaderboard
from retailcast.operators.splits import with_holdout
from retailcast.settings import HOLDOUT, SEASONAL_PERIOD

NAIVE = "naive"
SEASONAL_NAIVE = "seasonal_naive_7"
ROLLING_MEAN = "rolling_mean_7"
SIMPLE_MODELS = (NAIVE, SEASONAL_NAIVE, ROLLING_MEAN)


def with_baseline(
    series_df: DataFrame, keys: Keys, value_col: str = SALES
) -> DataFrame:
    """Add ``actual`` and the seasonal naive ``baseline`` (a seven-row lag)."""
    return series_df.withColumns(
        {
            "actual": F.col(value_col),
            "baseline": series_lag(value_col, SEASONAL_PERIOD, keys),
        }
    )


def with_simple_forecasts(
    series_df: DataFrame, keys: Keys, value_col: str = SALES
) -> DataFrame:
    """Add ``actual`` and the naive, weekly seasonal naive and trailing weekly mean forecasts."""
    return series_df.withColumns(
        {
            "actual": F.col(value_col),
            NAIVE: series_lag(value_col, 1, keys),
            SEASONAL_NAIVE: series_lag(value_col, SEASONAL_PERIOD, keys),
            ROLLING_MEAN: rolling("avg", value_col, SEASONAL_PERIOD, keys, ending=-1),
        }
    )


def holdout_rows(split_df: DataFrame, keys: Keys, value_col: str = SALES) -> DataFrame:
    """Return the test rows from ``with_holdout``, with ``step_no``, ``actual`` and ``baseline``."""
    test_df = with_baseline(split_df, keys, value_col).filter("is_test")
    return test_df.select(*keys, DATE, "step_no", "actual", "baseline")


def simple_holdout_forecasts(
    series_df: DataFrame, keys: Keys, value_col: str = SALES, holdout: int = HOLDOUT
) -> DataFrame:
    """Return baseline forecasts for each series' holdout. They may use pre-holdout values."""
    forecasts_df = with_holdout(
        with_simple_forecasts(series_df, keys, value_col), keys, holdout
    )
    return forecasts_df.filter("is_test").select(*keys, DATE, "actual", *SIMPLE_MODELS)


def simple_leaderboard(
    series_df: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    holdout: int = HOLDOUT,
    metrics: Sequence[str] = STANDARD_METRICS,
) -> DataFrame:
    """Rank the baseline forecasts per series, using holdout rows where all three are non-null."""
    forecasts_df = simple_holdout_forecasts(series_df, keys, value_col, holdout).filter(
        all_not_null(SIMPLE_MODELS)
    )
    ranked_df = leaderboard(
        forecasts_df, keys, {name: name for name in SIMPLE_MODELS}, metrics
    )
    return ranked_df.filter(F.col("n_scored") > 0)


def simple_errors_by_size(
    series_df: DataFrame,
    keys: Keys,
    value_col: str = SALES,
    holdout: int = HOLDOUT,
    n_buckets: int = 4,
) -> DataFrame:
    """Compute baseline holdout errors by quantile bucket of series size, from smallest to largest.

    A series' size is its mean value before the holdout. Only series whose entire holdout can be
    scored are included, so each has equal weight within its bucket.
    """
    split_df = with_holdout(
        with_simple_forecasts(series_df, keys, value_col),
        keys,
        holdout,
        SEASONAL_PERIOD,
    )
    eval_df = split_df.withColumn("tested", F.when(F.col("is_test"), F.col("actual")))
    errors = [
        F.struct(F.lit(name).alias("model_name"), mae("tested", name).alias("mae"))
        for name in SIMPLE_MODELS
    ]
    series_metrics_df = eval_df.groupBy(*keys).agg(
        F.round(F.avg(F.when(~F.col("is_test"), F.col("actual"))), RANK_DECIMALS).alias(
            "size"
        ),
        F.avg("tested").alias("mean_actual"),
        F.array(*errors).alias("errors"),
    )
    size_order = [F.asc(name) for name in ("size", *keys)]
    bucket_metrics_df = (
        with_ntile(series_metrics_df, size_order, n_buckets, "size_band")
        .select("size_band", "mean_actual", F.inline("errors"))
        .groupBy("size_band", "model_name")
        .agg(
            F.count("*").alias("n_series"),
            F.avg("mae").alias("mae"),
            F.avg("mean_actual").alias("mean_actual"),
        )
    )
    mean_actual = F.col("mean_actual")
    return bucket_metrics_df.withColumn(
        "mae_pct", F.when(mean_actual > 0, 100 * F.col("mae") / mean_actual)
    )
