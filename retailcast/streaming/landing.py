"""Read landing directories as streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from retailcast.sources import exports
from retailcast.sources.schemas import FEED_MESSAGE
from retailcast.sources.tables import replace_nan_with_null


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files in ``folder`` and its subdirectories."""
    reader = _create_stream_reader(spark, files_per_batch).schema(FEED_MESSAGE)
    return replace_nan_with_null(reader.parquet(folder, recursiveFileLookup=True))


def export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the CSV exports in ``folder``."""
    return exports.read_lines(_create_stream_reader(spark, files_per_batch), folder)
