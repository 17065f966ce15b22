"""Derive future driver values from the promotion and marketing plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import CALENDAR_FIELDS, DATE, STORE_KEYS, STORE
from retailcast.operators.calendar import with_future_days, with_holidays
from retailcast.operators.revisions import get_latest_revisions
from retailcast.operators.rollup import roll_up
from retailcast.settings import HORIZON, SEASONAL_PERIOD

PLANNED_DRIVERS = ("avg_discount_pct", "promo_sku_share", "marketing_spend")


def _recent_driver_means(reports: DataFrame) -> DataFrame:
    """Return each store's ``last_date`` and each driver's mean over its last 7 non-null days."""
    newest_first = Window.partitionBy(STORE).orderBy(F.desc(DATE))
    recent = roll_up(reports, STORE_KEYS, PLANNED_DRIVERS).withColumns(
        {
            name: F.when(
                F.count(name).over(newest_first) <= SEASONAL_PERIOD, F.col(name)
            )
            for name in PLANNED_DRIVERS
        }
    )
    return recent.groupBy(STORE).agg(
        F.max(DATE).alias("last_date"),
        *(F.avg(name).alias(name) for name in PLANNED_DRIVERS),
    )


def apply_plans(days: DataFrame, plans: DataFrame, holidays: DataFrame) -> DataFrame:
    """Apply the holiday calendar and the latest plan's drivers to future store-days.

    If that plan has no value for a driver, the existing value is kept. Superseded plans are never
    used as a fallback.
    """
    latest_plans = get_latest_revisions(
        plans, [STORE, "plan_date"], ["issued_at", "plan_id"]
    ).select(
        STORE,
        F.col("plan_date").alias("forecast_date"),
        "plan_id",
        F.struct(*PLANNED_DRIVERS).alias("plan"),
    )
    planned = days.join(latest_plans, [STORE, "forecast_date"], "left").withColumns(
        {name: F.coalesce(f"plan.{name}", name) for name in PLANNED_DRIVERS}
    )
    return with_holidays(planned.drop("plan"), holidays, "forecast_date")


def planned_drivers(
    reports: DataFrame, plans: DataFrame, holidays: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return each store's planned drivers over the horizon, falling back to its recent means."""
    days = apply_plans(
        with_future_days(_recent_driver_means(reports), horizon), plans, holidays
    )
    columns = (
        "step_no",
        "forecast_date",
        "plan_id",
        *PLANNED_DRIVERS,
        *CALENDAR_FIELDS,
    )
    return days.select(STORE, *columns)
