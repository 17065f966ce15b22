"""Data skew tests: row-preserving operators must split a hot key holding a third of the rows.

The Spark config is scaled down to simulate large data: automatic broadcast joins are disabled,
and the skewed partition threshold is lowered to 64 kB.
"""

import re

import pytest
from pyspark.sql import functions as F

from retailcast.columns import STORE_DAY_KEYS
from retailcast.operators.revisions import with_row_action
from retailcast.operators.validation import with_verdicts
from retailcast.runtime import MAX_BROADCAST_ROWS
from retailcast.sources.keyed_table import upsert_rows
from tests.support import table

N_ROWS = 120_000
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture(autouse=True)
def scaled_down(spark):
    original_conf = {key: spark.conf.get(key) for key in SCALED_DOWN_CONF}
    for key, value in SCALED_DOWN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def reports(spark):
    """Build skewed reports in which every third row has the same store-day key."""
    skewed_df = spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 499) AS store_id",
        "date_add(DATE '2024-01-01', IF(id % 3 = 0, 0, int(id / 499))) AS sale_date",
        "double(hash(id)) AS store_net_sales",
    )
    return skewed_df.checkpoint()


def upsert_some(reports):
    changes_df = (
        reports.filter("store_net_sales > 2e9")
        .dropDuplicates(STORE_DAY_KEYS)
        .checkpoint()
    )
    target_df = reports.withColumn("row_action", F.lit("kept"))
    upserts_df = with_row_action(target_df, changes_df).checkpoint()
    return upsert_rows(target_df, upserts_df, STORE_DAY_KEYS, MAX_BROADCAST_ROWS + 1)


@pytest.mark.parametrize("operator", [with_verdicts, upsert_some])
def test_skew_join_splits_hot_key_across_tasks(reports, operator):
    result_df = operator(reports).withColumn("task", F.spark_partition_id())
    assert table(result_df).task.value_counts().max() < N_ROWS / 10
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "SortMergeJoin(skew=true)" in final_plan
    assert not re.search(r"SortMergeJoin \[.*Left(Semi|Anti)", final_plan)
