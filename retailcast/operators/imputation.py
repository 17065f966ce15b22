"""Impute missing drivers so that a single null does not exclude a store-day from the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import (
    DATE,
    DRIVERS,
    STORE_KEYS,
    SALES,
    STORE,
    STORE_DAY_KEYS,
    Keys,
)
from retailcast.functions.missing import all_not_null
from retailcast.functions.windows import series_window
from retailcast.operators.rollup import roll_up
from retailcast.runtime import broadcast_if_small, checkpoint, run_in_parallel


def _compute_driver_means(days: DataFrame, keys: Keys, output_col: str) -> DataFrame:
    means = F.struct(*(F.avg(driver).alias(driver) for driver in DRIVERS)).alias(
        output_col
    )
    lookup = checkpoint(days.filter(all_not_null(keys)).groupBy(*keys).agg(means))
    return broadcast_if_small(lookup, lookup.count())


def _fill_missing_drivers(
    days: DataFrame, source_col: str, count_col: str
) -> DataFrame:
    """Fill null drivers from the ``source_col`` struct; add the number filled as ``count_col``."""
    fill_flags = (
        F.isnull(driver) & F.isnotnull(f"{source_col}.{driver}") for driver in DRIVERS
    )
    return days.withColumns(
        {count_col: sum(is_filled.cast("int") for is_filled in fill_flags)}
        | {driver: F.coalesce(driver, f"{source_col}.{driver}") for driver in DRIVERS}
    ).drop(source_col)


def impute_drivers(reports: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every store-day with missing drivers imputed and a count per imputation source.

    The fallback order is the same-day regional mean, the same-day mean over all stores, a forward
    fill within the store, then 0. Values from later dates are never used.
    """
    regions = stores.select(STORE, "region_name")
    days = checkpoint(
        roll_up(reports, STORE_KEYS, [SALES, *DRIVERS]).join(regions, STORE, "left")
    )
    region_means, chain_means = run_in_parallel(
        reports.sparkSession,
        lambda: _compute_driver_means(days, ["region_name", DATE], "region"),
        lambda: _compute_driver_means(days, [DATE], "chain"),
    )
    days = days.join(region_means, ["region_name", DATE], "left").join(
        chain_means, DATE, "left"
    )
    days = _fill_missing_drivers(
        _fill_missing_drivers(days, "region", "n_from_region"), "chain", "n_from_chain"
    )

    last_known = (
        F.last(name, True).over(series_window(STORE_KEYS)).alias(name)
        for name in DRIVERS
    )
    days = _fill_missing_drivers(
        days.withColumn("past", F.struct(*last_known)), "past", "n_from_past"
    )
    zeros = F.struct(*(F.lit(0.0).alias(name) for name in DRIVERS))
    days = _fill_missing_drivers(days.withColumn("zeros", zeros), "zeros", "n_zeroed")
    return days.select(
        *STORE_DAY_KEYS, *days.drop(*STORE_DAY_KEYS, "region_name").columns
    )
