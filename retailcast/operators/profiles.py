"""Store sales profiles by weekday, month, holiday and store. Means are over raw reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, REPORTED_SALES, REPORTED_UNITS, STORE
from retailcast.functions.calendar import day_name
from retailcast.functions.metrics import RANK_DECIMALS
from retailcast.operators.ranking import with_global_rank, with_rank_in_series

DIMENSIONS = ("weekday_num", "month_num", "is_holiday", STORE)
_MEAN_SALES_COLUMNS = ("n_values", "avg_store_sales")


def aggregate_sales_by_dimension(reports: DataFrame, *dimensions: str) -> DataFrame:
    """Compute sales statistics for each of the given ``DIMENSIONS`` separately, in a single pass.

    Each profile function below selects its own grouping set from the result.
    """
    with_weekday = reports.withColumn("weekday_num", F.weekday(DATE))
    return with_weekday.groupingSets([[name] for name in dimensions], *dimensions).agg(
        F.count("*").alias("n_rows"),
        F.count(REPORTED_SALES).alias("n_values"),
        F.avg(REPORTED_SALES).alias("avg_store_sales"),
        F.stddev_samp(REPORTED_SALES).alias("std_store_sales"),
        F.avg(REPORTED_UNITS).alias("avg_store_units"),
    )


def _select_profile(stats: DataFrame, dimension: str, *measures: str) -> DataFrame:
    return stats.filter(F.isnotnull(dimension)).select(dimension, *measures)


def by_weekday(stats: DataFrame) -> DataFrame:
    """Return mean store sales per weekday (derived from the date), starting with Monday."""
    profile = _select_profile(stats, "weekday_num", *_MEAN_SALES_COLUMNS).orderBy(
        "weekday_num"
    )
    return profile.select(day_name(F.col("weekday_num")).alias("day_name"), "*")


def by_month(stats: DataFrame) -> DataFrame:
    """Return mean store sales per reported month, across all years."""
    return _select_profile(stats, "month_num", *_MEAN_SALES_COLUMNS)


def by_holiday(stats: DataFrame) -> DataFrame:
    """Return mean store sales and units for reported holidays and non-holidays."""
    return _select_profile(
        stats, "is_holiday", "n_rows", "avg_store_sales", "avg_store_units"
    )


def by_store(stats: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation of each store's sales."""
    return _select_profile(stats, STORE, *_MEAN_SALES_COLUMNS, "std_store_sales")


def _rounded_avg_sales() -> Column:
    return F.round("avg_store_sales", RANK_DECIMALS)


def rank_stores(stats: DataFrame) -> DataFrame:
    """Return the ``by_store`` profile with a ``sales_rank`` by descending mean sales."""
    return with_global_rank(
        by_store(stats), [_rounded_avg_sales().desc(), F.asc(STORE)], "sales_rank"
    )


def top_and_bottom_stores(stats: DataFrame, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` stores by mean sales, each ranked in descending order."""
    stores = by_store(stats).filter(F.col("n_values") > 0)
    descending = [_rounded_avg_sales().desc(), F.asc(STORE)]
    ascending = [_rounded_avg_sales().asc(), F.desc(STORE)]
    top = stores.orderBy(*descending).limit(n).withColumn("list_name", F.lit("top"))
    bottom = (
        stores.orderBy(*ascending).limit(n).withColumn("list_name", F.lit("bottom"))
    )
    ranked = with_rank_in_series(
        top.unionByName(bottom), ["list_name"], descending, "list_position"
    )
    return ranked.select(
        "list_name", "list_position", STORE, "avg_store_sales", "std_store_sales"
    )
