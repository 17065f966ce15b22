"""Tests for table upserts: incremental writes, idempotency and failure recovery."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailcast.columns import STORE_KEYS
from retailcast.operators.features import with_history_features
from retailcast.operators.revisions import compute_feature_updates
from retailcast.plans import loading
from retailcast.sources import files
from retailcast.sources.keyed_table import KeyedTable
from retailcast.sources.schemas import FEED_MESSAGE
from retailcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    make_message,
    make_store_series,
    table,
)


@pytest.fixture
def quarter(spark, tmp_path) -> KeyedTable:
    """Return a table for one store with daily sales of 1 from January through March."""
    sales_df = make_store_series(spark, {1: [1] * 91})
    keyed_table = KeyedTable(spark, str(tmp_path), sales_df.schema)
    keyed_table.overwrite(sales_df)
    return keyed_table


def get_data_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.glob("**/data/**/*.parquet")
    }


def count_parquet_rows(paths) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


def test_upsert_across_all_partitions_writes_only_changed_rows(spark, tmp_path):
    sales_df = make_store_series(spark, dict.fromkeys((1, 2, 3), [1] * 366))
    keyed_table = KeyedTable(spark, str(tmp_path), sales_df.schema)
    keyed_table.overwrite(sales_df)
    before = get_data_file_mtimes(tmp_path)
    keyed_table.upsert(
        make_store_series(spark, {2: [5] * 366}).filter("day(sale_date) = 9")
    )
    after = get_data_file_mtimes(tmp_path)
    assert (
        before.items() <= after.items()
        and count_parquet_rows(after.keys() - before) == 12
    )
    assert (
        sorted(table(keyed_table.read()).net_sales) == [1] * (3 * 366 - 12) + [5] * 12
    )


def test_read_by_date_prunes_month_partitions(spark, quarter):
    quarter.upsert(make_store_series(spark, {1: [5, 6], 2: [7]}))
    filtered_df = quarter.read([day(0), day(70)])
    assert collect_column(filtered_df, "net_sales", "sale_date", "store_id") == [
        5,
        7,
        1,
    ]
    assert not any("=202402" in path for path in filtered_df.inputFiles())


def test_batches_are_merged_then_compacted_into_base_files(spark, quarter):
    keyed_table = dataclasses.replace(quarter, max_batches=1)
    base_files = set(quarter.read().inputFiles())
    for sales in ([2, 2], [3]):
        keyed_table.upsert(make_store_series(spark, {1: sales}))
    assert len(set(keyed_table.read().inputFiles()) ^ base_files) == 1
    assert collect_column(keyed_table.read(), "net_sales") == [3, 2] + [1] * 89
    keyed_table.upsert(make_store_series(spark, {2: [4] * 30}))
    assert all(
        "year_month" in path and path not in base_files
        for path in keyed_table.read().inputFiles()
    )
    assert collect_column(keyed_table.read(), "net_sales", "store_id", "sale_date")[
        :3
    ] == [3, 2, 1]
    assert keyed_table.read().count() == 121


@pytest.mark.parametrize(
    "step, n_passed, visible_sales",
    [("write_json", 0, 91), ("rename", 0, 91), ("rename", 1, 251)],
    ids=["while writing rows", "while recording them", "while compacting"],
)
def test_interrupted_upsert_does_not_lose_or_duplicate_rows(
    spark, quarter, tmp_path, monkeypatch, step, n_passed, visible_sales
):
    passthrough_calls = [getattr(files, step)] * n_passed

    def delete_latest_file_and_fail(*args):
        if passthrough_calls:
            return passthrough_calls.pop()(*args)
        mtimes = get_data_file_mtimes(tmp_path)
        max(mtimes, key=mtimes.get).unlink()
        raise OSError("stopped")

    keyed_table = dataclasses.replace(quarter, max_batches=0)
    updates_df = make_store_series(spark, {1: [5] * 40})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, step, delete_latest_file_and_fail)
        keyed_table.upsert(updates_df)
    assert table(keyed_table.read()).net_sales.sum() == visible_sales
    keyed_table.upsert(updates_df)
    assert collect_column(keyed_table.read(), "net_sales") == [5] * 40 + [1] * 51


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    merged_df = loading.fact_upsert_job(spark, awkward_dir, str(tmp_path))
    expected_pdf = table(merged_df.drop("row_action"))
    feed_df = read_table(spark, awkward_dir, "store_daily_feed")
    reports_table = KeyedTable(spark, str(tmp_path / "reports"), merged_df.schema)
    loading.merge_feed(reports_table, feed_df)
    assert_same_rows(table(reports_table.read().drop("row_action")), expected_pdf)
    null_key_df = feed_df.filter("store_id IS NULL OR sale_date IS NULL")
    assert_same_rows(
        table(spark.read.parquet(str(tmp_path / "quarantine"))), table(null_key_df)
    )


def test_repeated_feature_refresh_writes_no_data_files(spark, awkward_dir, tmp_path):
    refreshed_df = loading.incremental_feature_refresh(
        spark, awkward_dir, str(tmp_path)
    )
    before = get_data_file_mtimes(tmp_path)
    features_table = KeyedTable(spark, str(tmp_path / "features"), refreshed_df.schema)
    loading.refresh_features(
        features_table, read_table(spark, awkward_dir, "store_daily_feed")
    )
    assert before and get_data_file_mtimes(tmp_path) == before


def test_correction_updates_features_for_its_date_and_next_four_weeks(spark):
    features_df = with_history_features(
        make_store_series(spark, {1: range(300), 2: range(300)}), STORE_KEYS
    )
    corrections = {3: -1.0, 100: -2.0, 140: -3.0, 290: -4.0}
    messages = [make_message(t, 1, t, sales) for t, sales in corrections.items()]
    feed_df = spark.createDataFrame(
        [*messages, make_message(0, 2, 50, 50.0)], FEED_MESSAGE
    )
    corrected_df = make_store_series(
        spark, {1: [corrections.get(t, t) for t in range(300)]}
    )
    affected_dates = [day(t + offset) for t in corrections for offset in range(29)]
    expected_df = with_history_features(corrected_df, STORE_KEYS).filter(
        F.col("sale_date").isin(affected_dates)
    )
    assert_same_rows(
        table(compute_feature_updates(features_df, feed_df)), table(expected_df)
    )
