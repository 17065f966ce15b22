"""Build the streaming jobs' tables by replaying archived input as files.

Spark writes each batch directly to a landing directory. The job processes the available files
and stops, then resumes from its checkpoint for the next batch, as it would under a scheduler.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailcast.runtime import new_scratch_path
from retailcast.sources import exports, files
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.tables import read_table
from retailcast.streaming.csv_ingest import ExportLoader
from retailcast.streaming.current_reports import (
    ChainTotals,
    CurrentReports,
    ForecastErrorMonitor,
)
from retailcast.streaming.feed_audit import FeedAudit
from retailcast.streaming.landing import export_stream, feed_stream
from retailcast.streaming.next_day import NextDayFeatures

N_BATCHES = 3


class StreamingJob(Protocol):
    """A job that consumes a stream and maintains a result in its output directory."""

    out: OutputFolder

    def start(
        self, stream_df: DataFrame, interval: str | None = None, /
    ) -> StreamingQuery:
        """Start or resume processing ``stream_df``."""

    def result(self) -> DataFrame:
        """Return the current result."""


def _replay_in_batches(
    job: StreamingJob,
    archive_df: DataFrame,
    split_key: str,
    write_batch: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    spark = job.out.spark
    landing_dir = new_scratch_path(job.out.spark, "landing")
    if files.exists(spark, job.out.path("progress")):
        raise FileExistsError(
            f"{job.out.root} already holds a stream; replay into a new folder"
        )
    for index in range(N_BATCHES):
        batch_df = archive_df.filter(
            F.pmod(F.zeroifnull(split_key), F.lit(N_BATCHES)) == index
        )
        write_batch(batch_df, f"{landing_dir}/delivery-{index}")
        job.start(read_stream(spark, landing_dir)).awaitTermination()
    return job.result()


def replay_feed(job: StreamingJob, feed_df: DataFrame) -> DataFrame:
    """Run ``job`` over archived messages, and return its result."""
    return _replay_in_batches(
        job, feed_df, "message_id", lambda df, path: df.write.parquet(path), feed_stream
    )


def replay_exports(job: StreamingJob, archive_df: DataFrame) -> DataFrame:
    """Run ``job`` over archived CSV lines, file by file, and return its result."""
    return _replay_in_batches(
        job, archive_df, "file_id", exports.restore_files, export_stream
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_daily_feed")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports as a stream, exactly once, and return the daily control totals."""
    job = ExportLoader(OutputFolder.at(spark, output_dir))
    return replay_exports(job, read_table(spark, data_dir, "store_daily_csv"))


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and upsert the latest report for each store-day."""
    return replay_feed(
        CurrentReports(OutputFolder.at(spark, output_dir)), _read_feed(spark, data_dir)
    )


def stream_chain_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into chain-wide daily totals, with corrections replacing earlier reports."""
    return replay_feed(
        ChainTotals(OutputFolder.at(spark, output_dir)), _read_feed(spark, data_dir)
    )


def stream_next_day_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and compute each store's next-day lag and rolling features."""
    return replay_feed(
        NextDayFeatures(OutputFolder.at(spark, output_dir)), _read_feed(spark, data_dir)
    )


def stream_forecast_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and compute daily error metrics for each external forecaster."""
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    job = ForecastErrorMonitor(OutputFolder.at(spark, output_dir), forecasts_df)
    return replay_feed(job, _read_feed(spark, data_dir))


def stream_feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and compute daily counts of redelivered, incomplete and late messages."""
    return replay_feed(
        FeedAudit(OutputFolder.at(spark, output_dir)), _read_feed(spark, data_dir)
    )
