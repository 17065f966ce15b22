"""Read the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _read(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    # A single file often has only one row group, which would limit text processing to one core.
    if len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which has the columns in ``DOCUMENT_COLUMNS``."""
    return _read(spark, f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table, which has columns ``page_id``, ``url`` and ``html``."""
    return _read(spark, f"{data_dir}/pages.parquet")
