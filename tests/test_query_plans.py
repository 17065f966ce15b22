"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from retailcast import catalog
from retailcast.plans import chain_series, products, store_baselines, store_diagnostics

QUERIES = catalog.discover_queries()

# These queries aggregate, repartition by series key, and need no further shuffles.
TWO_SHUFFLE_QUERIES = """
    store_feature_matrix store_moving_averages store_sales_differences store_holdout_split
    store_walk_forward_splits store_tail_state store_future_drivers store_seasonal_decomposition
    store_multiplicative_decomposition store_seasonal_amplitude_check store_acf store_pacf
    store_adf_test store_adf_differenced store_driver_regression store_baseline_forecasts
    store_baseline_leaderboard store_walk_forward_baseline store_walk_forward_average
    store_recursive_baselines product_store_day_rollup product_demand_sparsity
    product_stockout_spells product_feature_matrix product_baseline_leaderboard
""".split()
JOIN_QUERIES = """
    store_missing_dates store_calendar_fill store_planned_drivers store_residual_spikes
    calendar_field_check region_daily_drivers issued_forecast_scorecard issued_forecast_skill
    store_holt_winters_forecast product_promo_impact store_variability baseline_error_by_store_size
""".split()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


@pytest.mark.parametrize("name", TWO_SHUFFLE_QUERIES)
def test_partial_aggregation_precedes_exactly_two_shuffles(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert find_shuffles(plan) == ["hashpartitioning"] * 2
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", TWO_SHUFFLE_QUERIES + JOIN_QUERIES)
def test_no_cross_joins_or_unnecessary_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert bool(re.search("InArrow|InPandas|EvalPython", plan)) == (
        catalog.get_query_sql(name) is None
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (chain_series.chain_daily_sales, ["sale_date", "store_net_sales"]),
        (
            store_baselines.store_baseline_leaderboard,
            ["store_id", "sale_date", "store_net_sales"],
        ),
        (
            store_diagnostics.store_adf_test,
            ["store_id", "sale_date", "store_net_sales"],
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, query, columns
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.findall(r"(\w+):", plan.rpartition("ReadSchema: struct")[2]) == columns
    assert "IsNotNull(sale_date)" in plan.rpartition("PushedFilters")[2]


def test_chain_windows_run_after_aggregation(spark, sample_dir):
    plan = get_physical_plan(chain_series.chain_feature_matrix(spark, sample_dir))
    assert find_shuffles(plan) == ["SinglePartition", "hashpartitioning"]


@pytest.mark.parametrize(
    "query", [products.product_feature_matrix, products.product_store_day_rollup]
)
def test_single_product_file_is_aggregated_by_multiple_tasks(spark, sample_dir, query):
    sc = spark.sparkContext
    job_group = f"summing-{query.__name__}"
    df = query(spark, sample_dir)
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (scan_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(job_group))
    ).stageIds
    assert (len(df.inputFiles()), tracker.getStageInfo(scan_stage_id).numTasks) == (
        1,
        4,
    )
