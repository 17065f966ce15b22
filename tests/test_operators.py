"""Test operators on small series with known expected results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS, DRIVERS, HISTORY_FEATURES, STORE_KEYS
from retailcast.operators import backtest, decomposition, features, recursive
from retailcast.operators.baselines import simple_leaderboard
from retailcast.operators.correlation import autocorrelation, partial_autocorrelation
from retailcast.operators.describe import describe
from retailcast.operators.ranking import with_ntile, with_global_rank
from retailcast.operators.scoring import score
from retailcast.operators.validation import with_verdicts
from retailcast.operators.scoring import leaderboard
from retailcast.plans import products
from retailcast.plans.inputs import load_daily_reports
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    make_store_series,
    table,
)

RAMP = list(range(1, 121))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small datasets are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_error_metrics(spark):
    df = spark.createDataFrame(
        [(100, 110), (200, 170), (5, None)], "actual int, guess int"
    )
    (scores,) = score(df, CHAIN_KEYS, {"model": "guess"}).collect()
    assert tuple(scores) == pytest.approx(("model", 2, 20, 22.360680, 12.5))


def test_baseline_mae_on_linear_series(spark):
    ranked_df = simple_leaderboard(make_store_series(spark, {1: RAMP}), STORE_KEYS)
    assert collect_column(ranked_df, "mae", "mae_rank") == [1, 4, 7]


def test_history_features_exclude_current_day_and_use_row_offsets(spark):
    series = make_store_series(spark, {1: RAMP, 2: [0] * 120}).where(
        F.col("sale_date") != day(50)
    )
    pdf = table(
        features.with_history_features(series, STORE_KEYS).where("store_id = 1"),
        "sale_date",
    )
    first_complete = pdf.dropna().iloc[0]
    assert first_complete.net_sales == 29
    expected = [28, 22, 15, 1, 25, 14.5, 2.160247]
    assert list(first_complete[list(HISTORY_FEATURES)]) == pytest.approx(expected)
    assert pdf[pdf.sale_date == day(51)].lag_1.item() == 50


def test_moving_average_is_null_when_window_contains_null(spark):
    series = make_store_series(spark, {1: RAMP[:7]}).replace(4.0, None, "net_sales")
    smoothed_df = features.with_moving_averages(series, STORE_KEYS, spans=[2])
    assert collect_column(smoothed_df, "sales_ma_2") == [
        None,
        1.5,
        2.5,
        None,
        None,
        5.5,
        6.5,
    ]


def test_cast_to_double_returns_null_for_non_numeric_values(spark):
    rows = [(" 1e2 ", float("nan"), True), ("1d", 2.0, None)]
    df = spark.createDataFrame(rows, "text string, number double, flag boolean")
    assert features.cast_to_double(df, df.columns).collect() == [
        (100, None, 1),
        (None, 2, None),
    ]


@pytest.mark.parametrize("limit", [1, 100])
def test_quartiles_interpolate(spark, limit):
    series = make_store_series(spark, {1: [1, 2, 3, 10]})
    (row,) = describe(series, "net_sales", max_values_per_task=limit).collect()
    assert tuple(row) == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))


@pytest.mark.parametrize("keys", [CHAIN_KEYS, STORE_KEYS, ("store_id", "is_holiday")])
@pytest.mark.parametrize("limit", [0, 150])
def test_sort_based_statistics_for_large_groups_match_default(
    spark, awkward_dir, many_partitions, keys, limit
):
    reports_df = load_daily_reports(spark, awkward_dir)
    expected = table(describe(reports_df, "store_net_sales", keys))
    assert_same_rows(
        table(describe(reports_df, "store_net_sales", keys, limit)), expected
    )


def test_rank_and_ntile_are_global_across_partitions(spark, many_partitions):
    df = spark.range(1001).withColumn("size", F.expr("IF(id % 3 = 0, NULL, id % 10)"))
    order = [F.desc("size"), F.asc("id")]
    assert collect_column(with_global_rank(df, order, "rank"), "rank", *order) == list(
        range(1, 1002)
    )
    buckets = collect_column(with_ntile(df, order, 4, "band"), "band", *order)
    assert buckets == [4 * index // 1001 + 1 for index in range(1001)]


@pytest.mark.parametrize("chunk_size", [1, 7, 10])
def test_duplicate_rows_are_distributed_across_partitions(
    spark, awkward_dir, chunk_size
):
    reports_df = load_daily_reports(spark, awkward_dir)
    pdf = table(
        with_verdicts(reports_df, chunk_size)
        .checkpoint()
        .withColumn("task", F.spark_partition_id())
    )
    assert_same_rows(pdf.drop(columns="task"), table(with_verdicts(reports_df)))
    assert pdf[pdf.store_net_sales == -3.5].task.nunique() > 3


@pytest.mark.parametrize("pattern", [[-3, -2, -1, 0, 1, 2, 3], [5, -1, -6, 2]])
def test_decomposition_recovers_known_trend_and_seasonality(spark, pattern):
    trend = 100 + 0.5 * np.arange(45)
    seasonal = np.resize(pattern, 45)
    series = make_store_series(spark, {1: trend + seasonal})
    components = decomposition.additive_decomposition(
        series, STORE_KEYS, period=len(pattern)
    )
    components = table(components, "sale_date")
    half_window = len(pattern) // 2
    assert components.seasonal.to_numpy() == pytest.approx(seasonal)
    assert components.trend.dropna().to_numpy() == pytest.approx(
        trend[half_window:-half_window]
    )
    assert components.resid.dropna().to_numpy() == pytest.approx(0, abs=1e-9)


def test_acf_and_pacf_satisfy_yule_walker_equations(spark):
    assert collect_column(
        autocorrelation(make_store_series(spark, {1: RAMP[:5]}), CHAIN_KEYS, max_lag=2),
        "acf",
        "lag_rows",
    ) == pytest.approx([1, 0.4, -0.1])
    series = make_store_series(
        spark, {1: np.random.default_rng(0).normal(size=130).cumsum()}
    )
    acf = np.array(
        collect_column(autocorrelation(series, STORE_KEYS), "acf", "lag_rows")
    )
    lags = np.abs(np.subtract.outer(range(60), range(60)))
    expected = [
        np.linalg.solve(acf[lags[:k, :k]], acf[1 : k + 1])[-1] for k in range(1, 61)
    ]
    pacf = collect_column(
        partial_autocorrelation(series, STORE_KEYS), "pacf", "lag_rows"
    )
    assert pacf == pytest.approx([1, *expected])


def test_folds_use_expanding_windows_and_stable_numbering(spark):
    folds = backtest.get_fold_boundaries(
        make_store_series(spark, {1: range(300), 2: range(67)}), STORE_KEYS
    )
    assert collect_column(folds.where("store_id = 1"), "n_train", "fold_no") == list(
        range(120, 300, 30)
    )
    assert collect_column(folds.where("store_id = 2"), "fold_no", "fold_no") == [5, 6]


def test_projected_drivers_use_recursive_moving_average(spark):
    series = make_store_series(spark, {1: RAMP[:7]}, **dict.fromkeys(DRIVERS, RAMP))
    projected_df = recursive.projected_drivers(series, STORE_KEYS, horizon=3)
    assert collect_column(projected_df, "temp_c", "step_no") == pytest.approx(
        [4, 4.428571, 4.775510]
    )


def test_recursive_lag_7_forecast_repeats_last_week(spark):
    origins = recursive.forecast_origins(
        make_store_series(spark, {1: RAMP}), STORE_KEYS, drivers=()
    )
    forecast_df = recursive.recursive_forecast(
        origins, STORE_KEYS, lambda df: df.withColumn("forecast", df.lag_7)
    )
    assert collect_column(forecast_df, "forecast", "step_no") == list(
        np.resize(RAMP[-7:], 30)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales_pdf = pd.read_parquet(f"{data_dir}/fact_store_product_daily.parquet")
    groups = sales_pdf.dropna(subset="net_sales").groupby("product_id").net_sales
    rows = products.approx_sales_quartiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = np.sort(groups.get_group(row.product_id))
        exact = (len(values), values.mean(), values[0], values[-1])
        assert (
            row.n_values,
            row.mean_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for q, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = np.quantile(
                values, [q - 0.001, q + 0.001], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    sales_rows = [
        {"store_id": n // 40, "product_id": n % 997, "sale_date": day(n % 31)}
        for n in range(90_000)
    ]
    counts, counts_with_duplicates = (
        products.approx_series_counts(
            spark,
            awkward_tables.write(tmp_path / name, {"fact_store_product_daily": rows}),
        ).first()
        for name, rows in (
            ("once", [*sales_rows, {}]),
            ("repeated", sales_rows[::-2] + sales_rows),
        )
    )
    assert counts[:4] == (day(0), 90_000, 2250, 997)
    assert counts[4:] == pytest.approx((90_000, 2250 * 31), rel=0.03)
    assert counts_with_duplicates[2:] == counts[2:]


def test_models_are_scored_on_common_non_null_rows(spark):
    rows = [
        (1, 10.0, 9.0, 7.0),
        (1, 10.0, 50.0, None),
        (2, 10.0, None, 6.0),
        (2, None, 1.0, 1.0),
    ]
    forecast_df = spark.createDataFrame(
        rows, "fold_no int, actual double, a double, b double"
    )
    ranked_df = leaderboard(forecast_df, ["fold_no"], {"a": "a", "b": "b"}, ["mae"])
    assert sorted(ranked_df.collect()) == [
        (1, "a", 1, 1, 1),
        (1, "b", 1, 3, 2),
        (2, "a", 0, None, 2),
        (2, "b", 1, 4, 1),
    ]
    folds = backtest.score_folds(forecast_df, (), {"a_": "a", "b_": "b"})
    assert sorted(folds.select("fold_no", "a_mae", "b_mae").collect()) == [
        (1, 1, 3),
        (2, None, 4),
    ]
