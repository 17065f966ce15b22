"""Tests for streaming jobs: late, duplicate and out-of-order messages, and failure recovery."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from retailcast.sources.exports import EXPECTED_HEADER
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.schemas import FEED_MESSAGE, TABLES
from retailcast.streaming import replay
from retailcast.streaming.csv_ingest import ExportLoader
from retailcast.streaming.current_reports import (
    ChainTotals,
    CurrentReports,
    ForecastErrorMonitor,
)
from retailcast.streaming.feed_audit import FeedAudit
from retailcast.streaming.landing import export_stream, feed_stream
from retailcast.streaming.next_day import NextDayFeatures, compute_tail_updates
from tests.support import collect_column, day, make_message


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def run_with_failure_and_restart(job, stream_df) -> None:
    """Fail once after a micro-batch is written but before its checkpoint commit, then restart."""
    original_handler = job.handle_batch

    def write_then_fail(batch_df, batch_id):
        original_handler(batch_df, batch_id)
        raise RuntimeError("crashed on purpose")

    job.handle_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        job.start(stream_df).awaitTermination()
    job.handle_batch = original_handler
    job.start(stream_df).awaitTermination()


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that writes messages and forces a job to reprocess them after a failure."""

    def write_and_process(job, *messages):
        spark.createDataFrame(messages, FEED_MESSAGE).write.parquet(
            str(landing), mode="append"
        )
        run_with_failure_and_restart(job, feed_stream(spark, str(landing)))

    return write_and_process


def test_stale_message_does_not_overwrite_newer_record(out, deliver):
    job = CurrentReports(out)
    deliver(
        job,
        make_message(5, 1, 0, 50.0),
        make_message(6, 1, 1, 60.0),
        make_message(7, None, 0, 1.0),
    )
    deliver(job, make_message(4, 1, 0, 40.0), make_message(8, 1, 1, None))
    assert collect_column(job.result(), "store_net_sales") == [50, None]
    assert collect_column(job.quarantine.read(), "message_id") == [7]


def test_correction_replaces_previous_value_in_chain_totals(out, deliver):
    job = ChainTotals(out)
    deliver(
        job,
        make_message(1, 1, 0, 10.0) | {"is_holiday": 1},
        make_message(2, 2, 0, 20.0),
    )
    assert collect_column(job.result(), "net_sales") == [30]
    deliver(
        job,
        make_message(3, 1, 0, 15.0) | {"is_holiday": 0},
        make_message(4, 1, 400, 1.0),
    )
    totals_df = (
        job.result().orderBy("sale_date").select("n_stores", "net_sales", "is_holiday")
    )
    assert totals_df.collect() == [(2, 35, 0), (1, 1, None)]


def test_retracting_actual_removes_forecast_score(spark, out, deliver):
    forecasts_df = spark.createDataFrame(
        [(1, 1, "Budget", day(-1), [12.0])], TABLES["issued_forecasts"]
    )
    job = ForecastErrorMonitor(out, forecasts_df)
    deliver(job, make_message(1, 1, 0, 10.0))
    assert job.result().collect() == [("budget", day(0), 1, 2, 2, 2)]
    deliver(job, make_message(2, 1, 0, None))
    assert job.result().isEmpty()


def test_features_are_emitted_when_the_last_four_weeks_change(out, deliver):
    job = NextDayFeatures(out)
    deliver(
        job,
        *(
            make_message(100 * s + t, s, t, float(t))
            for s in (1, 2)
            for t in range(40)
            if t != 38
        ),
    )
    assert collect_column(job.result(), "lag_7", "store_id") == [32, 32]
    deliver(
        job,
        make_message(900, 1, 38, 38.0),
        make_message(901, 2, 0, -1.0),
        make_message(0, 2, 39, -1.0),
    )
    assert collect_column(job.result(), "lag_7", "store_id") == [33, 32]
    assert collect_column(job.updates.read(), "store_id", "batch_id", "store_id") == [
        1,
        2,
        1,
    ]


def test_duplicate_message_only_increments_delivery_count(out, deliver):
    job = FeedAudit(out)
    invalid_message = make_message(1, None, 0, None)
    deliver(job, invalid_message, invalid_message)
    deliver(job, invalid_message, make_message(2, 1, 365, 5.0))
    assert job.result().collect() == [(day(366), 4, 2, 1, 1, 1, 366)]


def test_each_export_is_loaded_exactly_once(spark, out, landing):
    job = ExportLoader(out)
    for store in (1, 2):
        lines = [EXPECTED_HEADER, f"{store},2024-01-01,10.5" + "," * 12, "cut off"]
        (landing / f"{store}.csv").write_text("\n".join(lines))
        run_with_failure_and_restart(job, export_stream(spark, str(landing)))
    assert job.result().collect() == [(day(0), 2, 0, 21)]
    assert (job.reports.read().count(), job.quarantine.read().count()) == (2, 2)


def test_replay_runs_multiple_batches_and_requires_new_output_dir(
    spark, awkward_dir, out
):
    replay.stream_feed_audit(spark, awkward_dir, out.root)
    assert out.read("counts").select("batch_id").distinct().count() == replay.N_BATCHES
    with pytest.raises(FileExistsError):
        replay.stream_feed_audit(spark, awkward_dir, out.root)


def test_next_day_features_use_no_python_udfs(spark, out):
    messages_df = spark.createDataFrame([make_message(1, 1, 0, 1.0)], FEED_MESSAGE)
    updates_df = compute_tail_updates(NextDayFeatures(out).tails.read(), messages_df, 0)
    assert not re.search(
        "Python|Pandas|Arrow", updates_df._jdf.queryExecution().simpleString()
    )


def test_sales_overflow_appears_as_infinity_in_control_totals(spark, out, landing):
    (landing / "1.csv").write_text("1,2024-01-01,1e999" + "," * 12)
    job = ExportLoader(out)
    job.start(export_stream(spark, str(landing))).awaitTermination()
    assert job.result().collect() == [(day(0), 1, 0, float("inf"))]
