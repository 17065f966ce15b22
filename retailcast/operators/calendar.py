"""Calendar operations for time series: holiday flags, gap filling and future dates."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import (
    CHAIN_KEYS,
    DATE,
    DRIVERS,
    STORE_KEYS,
    SALES,
    STORE_DAY_KEYS,
    Keys,
)
from retailcast.functions.calendar import date_fields
from retailcast.functions.windows import series_window
from retailcast.operators.rollup import roll_up
from retailcast.runtime import broadcast_if_small, checkpoint
from retailcast.settings import HORIZON


def latest_date(df: DataFrame) -> datetime.date | None:
    """Return the maximum ``sale_date``, or None if there are no dates."""
    return df.agg(F.max(DATE)).first()[0]


def with_holidays(df: DataFrame, holidays_df: DataFrame, date_col: str) -> DataFrame:
    """Set ``is_holiday`` to 1 where ``date_col`` is in the holiday calendar, otherwise to 0."""
    flags_df = holidays_df.select(
        F.col("holiday_date").alias(date_col), F.lit(1).alias("is_holiday")
    )
    return (
        df.drop("is_holiday")
        .join(flags_df.distinct(), date_col, "left")
        .fillna({"is_holiday": 0})
    )


def with_future_days(origins_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Explode each row into the ``horizon`` days after its ``last_date``.

    Adds a 1-based ``step_no``, ``forecast_date`` and that date's weekday and month.
    """
    return (
        origins_df.withColumn(
            "step_no", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .withColumn("forecast_date", F.date_add("last_date", "step_no"))
        .withColumns(date_fields("forecast_date"))
    )


def fill_missing_dates(
    df: DataFrame, keys: Keys, end_date: datetime.date | None = None
) -> DataFrame:
    """Add a row with null measures, flagged ``is_added``, for each missing date in a series.

    A series spans its first date to its last, or to ``end_date`` if that is later. Each row is
    exploded over the gap that follows it, which avoids a join and preserves partitioning by series.
    """
    gap_end = F.date_sub(F.lead(DATE).over(series_window(keys)), 1)
    series_end = F.greatest(DATE, F.lit(end_date).cast("date"))
    exploded_df = df.withColumn("_until", F.coalesce(gap_end, series_end)).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.datediff("_until", DATE)))
    )
    is_added = F.col("_offset") > 0
    measures = [name for name in df.columns if name not in (*keys, DATE)]
    return exploded_df.select(
        *keys,
        F.date_add(DATE, "_offset").alias(DATE),
        is_added.alias("is_added"),
        *(F.when(~is_added, F.col(name)).alias(name) for name in measures),
    )


def densify_store_series(reports_df: DataFrame) -> DataFrame:
    """Fill date gaps in each store's series so that a seven-row lag is always the same weekday.

    Added rows get zero sales, with drivers and the holiday flag imputed from chain-level values.
    """
    imputed_cols = (*DRIVERS, "is_holiday")
    chain_df = checkpoint(
        roll_up(reports_df, CHAIN_KEYS, imputed_cols).select(
            DATE, F.struct(*imputed_cols).alias("chain")
        )
    )
    filled_df = fill_missing_dates(
        roll_up(reports_df, STORE_KEYS, [SALES, *imputed_cols]), STORE_KEYS
    )
    return (
        filled_df.join(broadcast_if_small(chain_df, chain_df.count()), DATE, "left")
        .select(
            *STORE_DAY_KEYS,
            "is_added",
            F.zeroifnull(SALES).alias(SALES),
            *(
                F.when(F.col("is_added"), F.col(f"chain.{name}"))
                .otherwise(F.col(name))
                .alias(name)
                for name in imputed_cols
            ),
        )
        .withColumns(date_fields(DATE))
    )
