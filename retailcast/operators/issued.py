"""Score externally issued forecasts, given as arrays of daily sales following an origin date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, STORE_KEYS, SALES, STORE, STORE_DAY_KEYS
from retailcast.functions.missing import nan_to_null
from retailcast.operators.revisions import get_latest_revisions
from retailcast.operators.rollup import daily_sales
from retailcast.operators.scoring import error_metrics, rank_by_mae
from retailcast.settings import SEASONAL_PERIOD


def _normalize_forecaster_names(issued: DataFrame) -> DataFrame:
    return issued.withColumn("forecaster", F.lower(F.trim("forecaster")))


def _explode_forecast_days(issued: DataFrame) -> DataFrame:
    exploded = issued.select("*", F.posexplode("daily_sales").alias("index", "value"))
    return exploded.select(
        STORE,
        "forecaster",
        "origin_date",
        "forecast_id",
        F.date_add("origin_date", F.col("index") + 1).alias(DATE),
        nan_to_null("value").alias("forecast"),
    ).filter(F.isnotnull("forecast"))


def get_latest_forecasts_per_origin(issued: DataFrame) -> DataFrame:
    """Return daily forecasts for every origin. A reissue replaces the entire earlier array."""
    dedup_keys = [STORE, "forecaster", "origin_date"]
    return _explode_forecast_days(
        get_latest_revisions(
            _normalize_forecaster_names(issued), dedup_keys, ["forecast_id"]
        )
    )


def get_latest_forecasts_per_day(issued: DataFrame) -> DataFrame:
    """Return each forecaster's latest ``forecast`` for each store-day."""
    daily_forecasts = _explode_forecast_days(_normalize_forecaster_names(issued))
    latest = get_latest_revisions(
        daily_forecasts, [*STORE_DAY_KEYS, "forecaster"], ["origin_date", "forecast_id"]
    )
    return latest.select(*STORE_DAY_KEYS, "forecaster", "forecast")


def _get_evaluation_sales(reports: DataFrame, issued: DataFrame) -> DataFrame:
    """Return daily store sales from a week before the first origin. Older reports are not read."""
    start_date = issued.agg(F.date_sub(F.min("origin_date"), SEASONAL_PERIOD)).scalar()
    return daily_sales(reports.filter(F.col(DATE) >= start_date), STORE_KEYS)


def forecaster_scorecard(issued: DataFrame, reports: DataFrame) -> DataFrame:
    """Return errors and ``mae_rank`` per store and forecaster, over all origins and horizons."""
    actuals = _get_evaluation_sales(reports, issued).withColumnRenamed(SALES, "actual")
    scores = (
        get_latest_forecasts_per_origin(issued)
        .join(actuals, list(STORE_DAY_KEYS))
        .groupBy(STORE, "forecaster")
        .agg(F.count("*").alias("n_scored"), *error_metrics("forecast"))
    )
    return rank_by_mae(scores, STORE_KEYS, "forecaster")


def skill_by_horizon(issued: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each forecaster's MAE with a seasonal naive baseline, by horizon week.

    The baseline repeats the last week up to the origin. A ``mae_ratio`` below 1 means that the
    forecaster outperforms it.
    """
    sales = _get_evaluation_sales(reports, issued)
    weeks_ahead = F.ceil(F.datediff(DATE, "origin_date") / SEASONAL_PERIOD).cast("int")
    return (
        get_latest_forecasts_per_origin(issued)
        .withColumn("horizon_week", weeks_ahead)
        .withColumn(
            "baseline_date", F.date_sub(DATE, F.col("horizon_week") * SEASONAL_PERIOD)
        )
        .join(sales.toDF(STORE, DATE, "actual"), [STORE, DATE])
        .join(sales.toDF(STORE, "baseline_date", "baseline"), [STORE, "baseline_date"])
        .groupBy("forecaster", "horizon_week")
        .agg(
            F.count("*").alias("n_scored"),
            *error_metrics("forecast", ["mae"], "forecast_"),
            *error_metrics("baseline", ["mae"], "baseline_"),
        )
        .withColumn("mae_ratio", F.try_divide("forecast_mae", "baseline_mae"))
    )
