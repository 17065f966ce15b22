"""Analyse and forecast intermittent demand at the product level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import (
    DATE,
    DATE_FIELDS,
    HISTORY_FEATURES,
    STORE_PRODUCT_KEYS,
    PRODUCT_KEYS,
    PRODUCT,
    SALES,
    UNITS,
)
from retailcast.functions.missing import all_not_null
from retailcast.operators import demand
from retailcast.operators.baselines import simple_leaderboard
from retailcast.operators.describe import describe_approximately
from retailcast.operators.features import drop_incomplete
from retailcast.operators.pooled_trees import ModelInputs, TrainingSet, fit_pooled
from retailcast.operators.recursive import forecast_origins, recursive_forecast
from retailcast.operators.scoring import SPARSE_METRICS, score
from retailcast.plans.comparisons import BOOSTING_MODELS
from retailcast.runtime import checkpoint
from retailcast.settings import HOLDOUT, SEASONAL_PERIOD, WARM_UP, Boosting
from retailcast.sources.keyed_table import upsert_forecasts
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.tables import read_table

_STORE_PRODUCT_INPUTS = ModelInputs(
    demand.DEMAND_FEATURES, UNITS, scaled_by=(), non_negative=True
)


def _load_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_store_product_daily")


def product_store_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product rows to store-day sales, discount, and promotion and stockout rates."""
    return demand.aggregate_store_days(_load_product_sales(spark, data_dir))


def product_demand_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand intermittency and variability for each store-product pair."""
    return demand.sparsity_metrics(_load_product_sales(spark, data_dir))


def product_promo_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotional lift in each product's daily units across all stores."""
    products = read_table(spark, data_dir, "dim_product")
    return demand.promotion_impact(_load_product_sales(spark, data_dir), products)


def product_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and their estimated lost demand for each store-product pair."""
    return demand.find_stockout_periods(_load_product_sales(spark, data_dir))


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales statistics per product in a single pass, with approximate quartiles."""
    sales = _load_product_sales(spark, data_dir).filter(all_not_null([PRODUCT, SALES]))
    return describe_approximately(sales, SALES, PRODUCT_KEYS).drop("std_value")


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of active stores, products and series for sizing forecast jobs."""
    return demand.monthly_series_counts(_load_product_sales(spark, data_dir))


def product_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units and 11 features per store-product pair, including zero-sales days."""
    sales = _load_product_sales(spark, data_dir)
    return demand.demand_features(
        sales, STORE_PRODUCT_KEYS, demand.get_series_end_date(sales)
    )


def product_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three baseline forecasts of daily units for each store-product pair."""
    sales = _load_product_sales(spark, data_dir)
    daily_units = demand.get_recent_daily_units(
        sales,
        STORE_PRODUCT_KEYS,
        demand.get_series_end_date(sales),
        HOLDOUT + SEASONAL_PERIOD,
    )
    return simple_leaderboard(
        daily_units, STORE_PRODUCT_KEYS, UNITS, metrics=SPARSE_METRICS
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write one-day-ahead forecasts for the last 90 days, and error metrics per product.

    A single pooled model forecasts all store-product pairs.
    """
    out = OutputFolder.at(spark, output_dir)
    sales = _load_product_sales(spark, data_dir)
    end_date = demand.get_series_end_date(sales)
    features = checkpoint(demand.demand_features(sales, STORE_PRODUCT_KEYS, end_date))
    is_test = F.col(DATE) > F.date_sub(F.lit(end_date).cast("date"), HOLDOUT)

    model = TrainingSet.of(
        features.filter(~is_test), _STORE_PRODUCT_INPUTS, merge_equal=True
    ).fit(boosting)
    forecasts = model.predict(features.filter(is_test))
    actual = F.col(UNITS).alias("actual")
    baseline = F.col("lag_7").cast("bigint").alias("baseline")
    result = out.write(
        RESULT,
        forecasts.select(*STORE_PRODUCT_KEYS, DATE, actual, baseline, "forecast"),
    )
    out.write("scores", score(result, PRODUCT_KEYS, BOOSTING_MODELS, SPARSE_METRICS))
    return result


def product_recursive_forecast(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Recursively forecast each product's chain-wide units for the next 30 days."""
    sales = _load_product_sales(spark, data_dir)
    end_date = demand.get_series_end_date(sales, PRODUCT_KEYS)
    history = checkpoint(
        demand.demand_features(sales, PRODUCT_KEYS, end_date).drop(*demand.FLAGS)
    )
    feature_cols = (*HISTORY_FEATURES, *DATE_FIELDS)
    inputs = ModelInputs(feature_cols, UNITS, scaled_by=PRODUCT_KEYS, non_negative=True)
    model = fit_pooled(history, inputs, boosting)
    origins = model.with_scale(
        forecast_origins(history, PRODUCT_KEYS, UNITS, drivers=())
    )
    return recursive_forecast(origins, PRODUCT_KEYS, model.predict).select(
        PRODUCT,
        "step_no",
        "forecast_date",
        "forecast",
        "lag_1",
        "lag_7",
        "roll_mean_28",
    )


def store_product_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Forecast the next 30 days of units per store-product pair and upsert the results.

    Each pair requires eight weeks of history. Assumes no future promotions or stockouts.
    """
    sales = _load_product_sales(spark, data_dir)
    end_date = demand.get_series_end_date(sales)
    history = demand.demand_features(sales, STORE_PRODUCT_KEYS, end_date)
    model = TrainingSet.of(history, _STORE_PRODUCT_INPUTS, merge_equal=True).fit(
        boosting
    )
    recent_units = drop_incomplete(
        demand.get_recent_daily_units(sales, STORE_PRODUCT_KEYS, end_date, 2 * WARM_UP),
        STORE_PRODUCT_KEYS,
        (),
    )
    origins = forecast_origins(recent_units, STORE_PRODUCT_KEYS, UNITS, drivers=())
    origins_with_zero_flags = origins.withColumns(dict.fromkeys(demand.FLAGS, F.lit(0)))
    forecasts = recursive_forecast(
        origins_with_zero_flags, STORE_PRODUCT_KEYS, model.predict
    ).select(
        *STORE_PRODUCT_KEYS, "step_no", "forecast_date", "forecast", *HISTORY_FEATURES
    )
    return upsert_forecasts(
        forecasts,
        OutputFolder.at(spark, output_dir),
        STORE_PRODUCT_KEYS,
        "forecast_date",
    )
