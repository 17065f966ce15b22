"""Features and metrics for intermittent product demand.

The product sales table is sparse: it has rows only for days with activity. Each series still spans
every day from its first row to the table's latest date, with zero units on missing days. Missing
days are materialized only where lags need them; elsewhere they are counted with date arithmetic.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import (
    DATE,
    DATE_FIELDS,
    HISTORY_FEATURES,
    STORE_PRODUCT_KEYS,
    PRODUCT,
    SALES,
    STORE,
    STORE_DAY_KEYS,
    UNITS,
    Keys,
)
from retailcast.functions.calendar import date_fields
from retailcast.functions.history import collect_in_date_order, history_features
from retailcast.functions.missing import all_not_null, total
from retailcast.functions.windows import series_window, series_row_number
from retailcast.operators.calendar import fill_missing_dates, latest_date
from retailcast.runtime import task_count
from retailcast.settings import WARM_UP

FLAGS = ("is_promo", "is_stockout")
DEMAND_FEATURES = (*HISTORY_FEATURES, *FLAGS, *DATE_FIELDS)
USUAL_DEMAND_DAYS = 28
# Theta sketches with 2 ** 14 entries are exact up to that cardinality and within about 1% above it.
_SKETCH_BITS = 14
_N_SLICES = 4


def _drop_null_keys(sales_df: DataFrame, keys: Keys) -> DataFrame:
    return sales_df.filter(all_not_null([*keys, DATE]))


def _repartition_into_slices(sales_df: DataFrame, keys: Keys) -> DataFrame:
    """Drop null keys and split each input partition across tasks by a hash of series and date.

    Map-side aggregation holds an entry for every series and date in a task, each about 20 times
    the row's size on disk. Scanning once per slice reduces the memory per task, while rows for the
    same series and date are still combined before the shuffle.
    """
    df = _drop_null_keys(sales_df, keys)
    slice_id = F.pmod(F.xxhash64(*keys, DATE), _N_SLICES)
    return reduce(
        DataFrame.unionByName, (df.filter(slice_id == n) for n in range(_N_SLICES))
    )


def _flag_aggregates() -> list[Column]:
    return [F.max(F.col(flag).eqNullSafe(1).cast("int")).alias(flag) for flag in FLAGS]


def _date_literal(day: datetime.date | None) -> Column:
    return F.lit(day).cast("date")


def get_series_end_date(
    sales_df: DataFrame, keys: Keys = STORE_PRODUCT_KEYS
) -> datetime.date | None:
    """Return the end date shared by all series: the latest date among rows with non-null keys."""
    return latest_date(_drop_null_keys(sales_df, keys))


def aggregate_active_days(
    sales_df: DataFrame, keys: Keys = STORE_PRODUCT_KEYS
) -> DataFrame:
    """Aggregate by series and active day, summing units and setting each flag if any row has it."""
    grouped = _repartition_into_slices(sales_df, keys).groupBy(*keys, DATE)
    return grouped.agg(total(UNITS).alias(UNITS), *_flag_aggregates())


def get_recent_daily_units(
    sales_df: DataFrame, keys: Keys, end_date: datetime.date | None, n_days: int
) -> DataFrame:
    """Return each series' daily units for the ``n_days`` ending on ``end_date``.

    To avoid shuffling the full history, older rows are collapsed onto the day before the window,
    where they only mark that the series had already started.
    """
    cutoff_date = F.date_sub(_date_literal(end_date), n_days)
    clamped_df = _drop_null_keys(sales_df, keys).withColumn(
        DATE, F.greatest(DATE, cutoff_date)
    )
    filled_df = fill_missing_dates(
        aggregate_active_days(clamped_df, keys).drop(*FLAGS), keys, end_date
    )
    return (
        filled_df.filter(F.col(DATE) > cutoff_date)
        .select(*keys, DATE, UNITS)
        .fillna(0, [UNITS])
    )


def demand_features(
    sales_df: DataFrame, keys: Keys, end_date: datetime.date | None
) -> DataFrame:
    """Return daily units with lag, rolling, flag and calendar features.

    The output runs from each series' fifth week to ``end_date``. Only active days are shuffled and
    sorted. Inactive days, the majority, become rows when the series array is exploded, and their
    features are read directly from that array. The partition count is explicit because Spark would
    base it on the small shuffle size rather than the much larger exploded output.
    """
    zero_record = F.struct(*(F.lit(0).alias(name) for name in (UNITS, *FLAGS)))

    def fill_gap_after(day: Column, index: Column) -> Column:
        next_date = F.coalesce(
            F.get("active", index + 1)[DATE], F.date_add(_date_literal(end_date), 1)
        )
        gap_days = F.datediff(next_date, day[DATE]) - 1
        return F.array(
            F.array(day.dropFields(DATE)), F.array_repeat(zero_record, gap_days)
        )

    series_df = (
        aggregate_active_days(sales_df, keys)
        .repartition(task_count(sales_df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            F.min(DATE).alias("first_date"),
            collect_in_date_order(UNITS, *FLAGS).alias("active"),
        )
        .withColumn("days", F.flatten(F.flatten(F.transform("active", fill_gap_after))))
        .withColumn("history", F.col(f"days.{UNITS}").cast("array<double>"))
    )
    daily_df = (
        series_df.select("*", F.posexplode_outer("days").alias("index", "day"))
        .filter(F.col("index") >= WARM_UP)
        .select("*", "day.*", F.date_add("first_date", "index").alias(DATE))
    )
    features = history_features(
        lambda n: F.expr(f"get(history, index - {n})")
    ) | date_fields(DATE)
    return daily_df.withColumns(features).select(*keys, DATE, UNITS, *DEMAND_FEATURES)


def aggregate_store_days(sales_df: DataFrame) -> DataFrame:
    """Aggregate product-level rows into the measures of the daily store report."""
    per_product_df = (
        _repartition_into_slices(_drop_null_keys(sales_df, STORE_PRODUCT_KEYS), [STORE])
        .groupBy(*STORE_DAY_KEYS, PRODUCT)
        .agg(
            F.sum(SALES).alias(SALES),
            F.sum(UNITS).alias(UNITS),
            F.sum("discount_pct").alias("discount_total"),
            F.count("discount_pct").alias("n_discounts"),
            *_flag_aggregates(),
        )
    )
    return per_product_df.groupBy(*STORE_DAY_KEYS).agg(
        F.count("*").alias("n_products"),
        total(SALES).alias(SALES),
        total(UNITS).alias(UNITS),
        F.try_divide(F.sum("discount_total"), F.sum("n_discounts")).alias(
            "avg_discount_pct"
        ),
        F.avg("is_promo").alias("promo_sku_share"),
        F.avg("is_stockout").alias("stockout_sku_share"),
    )


def sparsity_metrics(sales_df: DataFrame, keys: Keys = STORE_PRODUCT_KEYS) -> DataFrame:
    """Compute each series' demand frequency, demand size and longest run of days without demand."""
    end_date = _date_literal(get_series_end_date(sales_df, keys))
    has_demand = F.col(UNITS) > 0
    demand = F.when(has_demand, F.col(UNITS))
    demand_date = F.when(has_demand, F.col(DATE))
    running_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(
        F.date_add(F.max(demand_date).over(preceding_window), 1),
        F.min(DATE).over(running_window),
    )
    daily_df = aggregate_active_days(sales_df, keys).withColumn(
        "idle_before", F.datediff(DATE, gap_start)
    )

    n_days = (F.datediff(end_date, F.min(DATE)) + 1).cast("bigint")
    trailing_gap_days = F.coalesce(F.datediff(end_date, F.max(demand_date)), n_days)
    return daily_df.groupBy(*keys).agg(
        F.min(DATE).alias("first_date"),
        n_days.alias("n_days"),
        F.count(demand).alias("n_demand_days"),
        (1 - F.count(demand) / n_days).alias("idle_share"),
        F.avg(demand).alias("mean_demand"),
        F.stddev_samp(demand).alias("std_demand"),
        F.greatest(F.max("idle_before"), trailing_gap_days).alias("longest_idle_run"),
    )


def promotion_impact(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compare each product's mean units on promo and regular store-days, excluding stockouts."""
    end_date = _date_literal(get_series_end_date(sales_df))
    in_stock = F.col("is_stockout") == 0
    is_promoted = in_stock & (F.col("is_promo") == 1)
    is_regular = in_stock & (F.col("is_promo") == 0)
    per_store_product_df = (
        aggregate_active_days(sales_df)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            F.count_if(is_promoted).alias("promo_days"),
            (F.datediff(end_date, F.min(DATE)) + 1 - F.count_if(~is_regular)).alias(
                "regular_days"
            ),
            total(F.when(is_promoted, F.col(UNITS))).alias("promo_units"),
            total(F.when(is_regular, F.col(UNITS))).alias("regular_units"),
        )
    )
    per_product_df = per_store_product_df.groupBy(PRODUCT).agg(
        F.sum("promo_days").alias("promo_days"),
        F.sum("regular_days").alias("regular_days"),
        F.try_divide(F.sum("promo_units"), F.sum("promo_days")).alias(
            "avg_promo_units"
        ),
        F.try_divide(F.sum("regular_units"), F.sum("regular_days")).alias(
            "avg_regular_units"
        ),
    )
    baseline_units = F.col("avg_regular_units")
    return per_product_df.join(
        products_df.select(PRODUCT, "category"), PRODUCT, "left"
    ).select(
        PRODUCT,
        "category",
        *per_product_df.columns[1:],
        F.when(baseline_units > 0, F.col("avg_promo_units") / baseline_units).alias(
            "promo_lift"
        ),
    )


def find_stockout_periods(
    sales_df: DataFrame,
    keys: Keys = STORE_PRODUCT_KEYS,
    lookback_days: int = USUAL_DEMAND_DAYS,
) -> DataFrame:
    """Find runs of consecutive stockout days and estimate the units lost in each.

    Baseline demand is the mean over in-stock days in the ``lookback_days`` before the stockout.
    """
    is_stockout = F.col("is_stockout") == 1
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date(DATE))
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    days_in_window = F.least(
        F.datediff(DATE, F.min(DATE).over(date_window)), F.lit(lookback_days)
    )
    baseline_units = F.try_divide(
        F.zeroifnull(F.sum(F.when(~is_stockout, F.col(UNITS))).over(lookback_window)),
        days_in_window - F.count_if(is_stockout).over(lookback_window),
    )
    stockouts_df = (
        aggregate_active_days(sales_df, keys)
        .withColumn("usual_units", baseline_units)
        .filter(is_stockout)
        .withColumn("spell", F.date_sub(DATE, series_row_number(keys)))
        .groupBy(*keys, "spell")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            F.count("*").alias("n_days"),
            F.sum(UNITS).alias("units_sold"),
            F.min_by("usual_units", DATE).alias("usual_units"),
        )
    )
    shortfall = F.col("usual_units") * F.col("n_days") - F.col("units_sold")
    lost_units = F.when(shortfall < 0, 0.0).otherwise(shortfall)
    return stockouts_df.drop("spell").withColumn("lost_units", lost_units)


def monthly_series_counts(sales_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct stores, products, series and store-days per month."""
    distinct_keys = {
        "n_stores": [STORE],
        "n_products": [PRODUCT],
        "n_series": STORE_PRODUCT_KEYS,
        "n_store_days": STORE_DAY_KEYS,
    }
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        ).alias(name)
        for name, columns in distinct_keys.items()
    ]
    return (
        _drop_null_keys(sales_df, STORE_PRODUCT_KEYS)
        .groupBy(F.trunc(DATE, "month").alias("month_start"))
        .agg(F.count("*").alias("n_rows"), *estimates)
    )
