"""Join forecasts to actuals, compute error metrics and rank the models."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import Keys
from retailcast.functions.metrics import METRICS, RANK_DECIMALS
from retailcast.functions.missing import all_not_null
from retailcast.operators.ranking import with_rank_in_series

STANDARD_METRICS = ("mae", "rmse", "mape_pct")
# Percentage errors are not meaningful for series that are mostly zero.
SPARSE_METRICS = ("mae", "rmse")


def error_metrics(
    forecast_col: str, metrics: Sequence[str] = STANDARD_METRICS, prefix: str = ""
) -> list[Column]:
    """Build aliased aggregate expressions for the error of ``forecast_col`` against ``actual``."""
    return [
        METRICS[name]("actual", forecast_col).alias(prefix + name) for name in metrics
    ]


def join_forecast_paths(
    holdout_df: DataFrame, fits: DataFrame, keys: Keys, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each holdout row to the ``forecast`` at its ``step_no`` in the series' ``path`` array.

    ``extra_cols`` are additional columns to include from ``fits``. Rows of a series with no path
    are kept, with nulls.
    """
    steps = fits.select(
        *keys, F.posexplode("path").alias("index", "forecast"), *extra_cols
    )
    steps = steps.withColumn("step_no", F.col("index") + 1).drop("index")
    return holdout_df.join(steps, [*keys, "step_no"], "left").drop("step_no")


def score_common_rows(
    forecasts: DataFrame, keys: Keys, forecast_cols: Iterable[str], error_agg: Column
) -> DataFrame:
    """Evaluate ``error_agg`` per group over the rows where all ``forecast_cols`` are non-null.

    Errors are only comparable when measured on the same days. If a model failed for an entire
    group, the other models are still scored.
    """
    coverage = F.array(
        *(all_not_null(["actual", column]) for column in forecast_cols)
    ).alias("covered")
    coverage_order = F.struct(F.size(F.array_remove("covered", False)), "covered")
    errors_by_coverage = forecasts.groupBy(*keys, coverage).agg(
        error_agg.alias("errors")
    )
    if not keys:
        fallback_df = forecasts.limit(0).agg(
            F.array().alias("covered"), error_agg.alias("errors")
        )
        errors_by_coverage = errors_by_coverage.union(fallback_df)
    return errors_by_coverage.groupBy(*keys).agg(
        F.max_by("errors", coverage_order).alias("errors")
    )


def score(
    forecasts: DataFrame,
    keys: Keys,
    models: Mapping[str, str],
    metrics: Sequence[str] = STANDARD_METRICS,
) -> DataFrame:
    """Compute error metrics per group and ``model_name`` on the same rows, in a single pass.

    ``models`` maps each model's name to the column that holds its forecast of ``actual``.
    """
    score_structs = [
        F.struct(
            F.lit(name).alias("model_name"),
            F.expr(f"count(actual, {column}) AS n_scored"),
            *error_metrics(column, metrics),
        )
        for name, column in models.items()
    ]
    scores = score_common_rows(
        forecasts, keys, models.values(), F.array(*score_structs)
    )
    return scores.select(*keys, F.inline("errors"))


def rank_by_mae(
    scores: DataFrame,
    keys: Keys,
    name_col: str = "model_name",
    decimals: int | None = RANK_DECIMALS,
) -> DataFrame:
    """Add ``mae_rank`` per group by ascending MAE, nulls last, breaking ties by ``name_col``."""
    mae = F.col("mae") if decimals is None else F.round("mae", decimals)
    return with_rank_in_series(
        scores, keys, [mae.asc_nulls_last(), F.asc(name_col)], "mae_rank"
    )


def leaderboard(
    forecasts: DataFrame,
    keys: Keys,
    models: Mapping[str, str],
    metrics: Sequence[str] = STANDARD_METRICS,
) -> DataFrame:
    """Score ``models`` and rank them within each group."""
    return rank_by_mae(score(forecasts, keys, models, metrics), keys)
