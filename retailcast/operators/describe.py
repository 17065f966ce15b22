"""Summary statistics with exact quartiles, for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import Keys
from retailcast.operators.ranking import with_running_count
from retailcast.runtime import broadcast_if_small, checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)

# Spark's exact percentile holds a group's values in one task; this many take about 100 MB.
MAX_VALUES_PER_TASK = 1_000_000
# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def _moments(value_col: str) -> list[Column]:
    return [
        F.count(value_col).alias("n_values"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("std_value"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def _named_quartiles(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def _describe_small(df: DataFrame, keys: Keys) -> DataFrame:
    quartiles = F.percentile("value", list(QUARTILES.values()))
    return df.groupBy(*keys).agg(*_moments("value"), *_named_quartiles(quartiles))


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("n_total") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("n_before") <= index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _quartile_bounds(min_size: int) -> Column:
    """Return guaranteed lower and upper bounds for each quartile, using approximate percentiles."""
    margin = 2 / _SKETCH_ACCURACY + 2 / min_size
    probs = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in QUARTILES.values()
        for sign in (-1, 1)
    ]
    return F.percentile_approx("value", probs, _SKETCH_ACCURACY)


def _snap_to_bounds(value: Column, bounds: Column) -> Column:
    """Round values outside all quartile intervals down to a bound (or -inf), preserving order."""
    capped = [
        F.when(value >= bounds[index], F.least(value, bounds[index + 1]))
        for index in range(0, 2 * len(QUARTILES), 2)
    ]
    return F.greatest(F.lit(-math.inf), *capped)


def _describe_large(
    df: DataFrame, keys: Keys, n_groups: int, min_size: int
) -> DataFrame:
    """Describe large groups with a distributed sort of values near quartiles, counting the rest."""
    summary_df = checkpoint(
        df.groupBy(*keys).agg(
            *_moments("value"), _quartile_bounds(min_size).alias("edges")
        )
    )
    valid_df = df.filter(F.isnotnull("value"))
    if keys:
        bounds_df = summary_df.select(F.struct(*keys).alias("_of"), "edges")
        valid_df = valid_df.join(
            broadcast_if_small(bounds_df, n_groups), F.struct(*keys) == F.col("_of")
        )
    else:
        valid_df = valid_df.withColumn("edges", summary_df.select("edges").scalar())
    snapped_df = valid_df.withColumn(
        "value", _snap_to_bounds(F.col("value"), F.col("edges"))
    )
    counts_df = snapped_df.groupBy(*keys, "value").count()
    quartiles_df = (
        with_running_count(counts_df, keys, [F.col("value")], F.col("count"))
        .groupBy(*keys)
        .agg(*(_interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()))
    )
    return (
        summary_df.unionByName(quartiles_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in STATISTICS))
    )


def describe(
    df: DataFrame,
    value_col: str,
    keys: Keys = (),
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per group.

    Group sizes are computed first. Groups too large for one task use a distributed algorithm that
    gives the same exact result.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    sizes_df = values_df.groupBy(*keys).agg(F.count("value").alias("n_values"))
    large_df = sizes_df.filter(F.col("n_values") > max_values_per_task)
    n_large = large_df.count()
    min_size = max_values_per_task + 1
    if n_large == 0:
        stats_df = _describe_small(values_df, keys)
    elif not keys:
        stats_df = _describe_large(values_df, keys, n_large, min_size)
    else:
        join_key = F.struct(*keys)
        large_keys_df = broadcast_if_small(
            checkpoint(large_df.select(join_key.alias("_group"))), n_large
        )
        join_cond = join_key == F.col("_group")
        stats_df = _describe_small(
            values_df.join(large_keys_df, join_cond, "left_anti"), keys
        ).unionByName(
            _describe_large(
                values_df.join(large_keys_df, join_cond, "left_semi"),
                keys,
                n_large,
                min_size,
            )
        )
    return stats_df.select(*keys, *STATISTICS)


def describe_measures(df: DataFrame, keys: Keys, measures: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics for several columns, one row per series and measure."""
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure_name"),
            *_moments(name),
            *_named_quartiles(F.percentile(name, list(QUARTILES.values()))),
        )
        for name in measures
    ]
    return (
        df.withColumns({name: F.col(name).cast("double") for name in measures})
        .groupBy(*keys)
        .agg(F.inline(F.array(*measure_stats)))
        .select(*keys, "measure_name", *STATISTICS)
    )


def describe_approximately(
    df: DataFrame, value_col: str, keys: Keys = (), rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``describe`` in one pass, with a relative rank error up to ``rank_error``."""
    quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / rank_error)
    )
    stats_df = df.groupBy(*keys).agg(*_moments(value_col), *_named_quartiles(quartiles))
    return stats_df.select(*keys, *STATISTICS)
