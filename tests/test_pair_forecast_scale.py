"""Test optimizations that scale the store-product forecast without changing its results."""

import datetime

import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import functions as F

from retailcast.columns import STORE_PRODUCT_KEYS
from retailcast.functions.history import (
    nth_from_end,
    history_features,
    next_day_features,
)
from retailcast.operators import block_boosting, demand, pooled_trees
from retailcast.operators.pooled_trees import ModelInputs, TrainingSet
from retailcast.runtime import task_count
from retailcast.settings import Boosting

INPUTS = ModelInputs(("a", "b"), "y", scaled_by=())


def make_synthetic_rows(spark, n_rows: int):
    ids = spark.range(n_rows, numPartitions=1)
    return ids.selectExpr("hash(id) / 1e9 AS a", "id % 7 AS b", "sin(a) * b AS y")


def fit_trees(training_set: TrainingSet, settings: Boosting) -> list:
    return training_set.fit(settings).ensemble.getOrDefault("trees")


@pytest.fixture
def scaled_down(monkeypatch):
    """Force block boosting for any training set, with small blocks and a parallelism of two."""
    monkeypatch.setattr(pooled_trees, "BLOCK_BOOSTING_ROWS", 0)
    monkeypatch.setattr(block_boosting, "BLOCK_ROWS", 20_000, raising=False)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


def test_blocks_are_cached_deserialized_in_balanced_partitions(
    spark, scaled_down, monkeypatch
):
    persist_calls, original_persist = [], RDD.persist

    def persist_spy(blocks, level):
        persist_calls.append(
            (level, blocks.map(lambda block: len(block[1])).glom().collect())
        )
        return original_persist(blocks, level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    TrainingSet.of(make_synthetic_rows(spark, 100_000), INPUTS, n_partitions=3).fit(
        Boosting(1, 1)
    )
    ((level, block_sizes_by_partition),) = persist_calls
    assert level.deserialized and level.useDisk
    assert block_sizes_by_partition == [[20_000, 20_000, 10_000]] * 2


def test_large_fit_binning_is_deterministic_without_checkpoint(
    spark, scaled_down, monkeypatch
):
    monkeypatch.setattr(
        pooled_trees, "checkpoint", lambda _: pytest.fail("copied the rows again")
    )
    df = make_synthetic_rows(spark, 20_000)
    settings = Boosting(2, 2, max_bins=16)
    first, second = (
        fit_trees(TrainingSet.of(train_df, INPUTS), settings)
        for train_df in (df, df.repartition(3))
    )
    assert first == second


def test_examples_are_partitioned_and_sorted_by_hash(spark):
    examples = TrainingSet.of(make_synthetic_rows(spark, 300), INPUTS).examples
    hash_cols = ("features", "label")
    partition_id = F.pmod(F.hash(*hash_cols), 4)
    sort_key = F.xxhash64(*hash_cols)
    actual = examples.select(F.spark_partition_id(), sort_key).collect()
    assert actual == sorted(examples.select(partition_id, sort_key).collect())


def test_sparse_sales_are_densified_with_full_parallelism(spark):
    sales_df = spark.range(200).selectExpr(
        "id AS store_id",
        "1L AS product_id",
        "DATE '2024-01-01' AS sale_date",
        "1L AS units",
        "0 AS is_promo",
        "0 AS is_stockout",
    )
    features_df = demand.demand_features(
        sales_df, STORE_PRODUCT_KEYS, datetime.date(2024, 12, 31)
    )
    assert features_df.rdd.getNumPartitions() == task_count(spark)


def test_unrolled_history_features_match_next_day_features(spark):
    history_expr = "transform(sequence(1, 28), n -> hash(id, n) / 7e3) AS history"
    series = spark.range(50).selectExpr(history_expr)
    history = F.col("history")
    unrolled = history_features(lambda n: nth_from_end(history, n), oldest_first=True)
    expected = next_day_features(history)
    assert (
        series.withColumns(unrolled).collect() == series.withColumns(expected).collect()
    )
