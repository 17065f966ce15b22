"""Aggregate store reports into daily series.

This is the only step that processes raw rows. Partial aggregation runs before the shuffle and the
output has one row per series and day, so skew by store or date does not affect downstream steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import (
    CALENDAR_FIELDS,
    DATE,
    DATE_FIELDS,
    DRIVERS,
    REPORTED_SALES,
    REPORTED_UNITS,
    SALES,
    STORE,
    UNITS,
    Keys,
)
from retailcast.functions.missing import all_not_null

UNKNOWN_REGION = "unknown"

SUMMARY_MEASURES = (
    SALES,
    UNITS,
    "avg_discount_pct",
    "promo_sku_share",
    "stockout_sku_share",
    "marketing_spend",
    "temp_c",
    "is_holiday",
)

_AGGREGATES = {
    SALES: f"coalesce(sum({REPORTED_SALES}), 0)",
    UNITS: f"coalesce(sum({REPORTED_UNITS}), 0)",
    "n_stores": f"count(DISTINCT {STORE})",
    **{name: f"avg({name})" for name in DRIVERS},
    "is_holiday": "max(is_holiday)",
    **{name: f"min({name})" for name in DATE_FIELDS},
}


def _aggregates(measures: Sequence[str]) -> list[Column]:
    return [F.expr(f"{_AGGREGATES[name]} AS {name}") for name in measures]


def roll_up(reports: DataFrame, keys: Keys, measures: Sequence[str]) -> DataFrame:
    """Aggregate to one row per series and date, dropping reports with a null key or date.

    Sales and units are summed, drivers use an unweighted mean, a day is a holiday if any report
    flags it, and weekday and month take the minimum reported value. Nulls are ignored.
    """
    grain = (*keys, DATE)
    return (
        reports.filter(all_not_null(grain)).groupBy(*grain).agg(*_aggregates(measures))
    )


def daily_sales(reports: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate daily net sales."""
    return roll_up(reports, keys, [SALES])


def daily_summary(reports: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate daily sales, units and the main drivers for overview reporting."""
    return roll_up(reports, keys, SUMMARY_MEASURES)


def daily_drivers(reports: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate daily net sales with all drivers and calendar fields for modelling."""
    return roll_up(reports, keys, [SALES, *DRIVERS, *CALENDAR_FIELDS])


def roll_up_by_region(reports: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate the store count and all daily measures by ``region_name`` and date.

    Reports with no region in ``stores`` are assigned to 'unknown'. That table grows with the
    chain, so it is joined to store-day aggregates rather than raw reports to avoid a skewed join.
    """
    partial_aggs = [
        F.expr(f"struct(sum({name}) total, count({name}) n) AS {name}")
        for name in DRIVERS
    ]
    mean_aggs = [
        F.expr(f"try_divide(sum({name}.total), sum({name}.n)) AS {name}")
        for name in DRIVERS
    ]
    store_days = (
        reports.filter(F.isnotnull(DATE))
        .groupBy(STORE, DATE)
        .agg(*_aggregates([SALES, UNITS, *CALENDAR_FIELDS]), *partial_aggs)
    )
    return (
        store_days.join(stores.select(STORE, "region_name"), STORE, "left")
        .fillna({"region_name": UNKNOWN_REGION})
        .groupBy("region_name", DATE)
        .agg(
            F.count(STORE).alias("n_stores"),
            *(F.sum(name).alias(name) for name in (SALES, UNITS)),
            *mean_aggs,
            *_aggregates(CALENDAR_FIELDS),
        )
    )
