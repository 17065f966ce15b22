"""Audit raw CSV files against their own headers, before any schema is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.missing import total
from retailcast.functions.parsing import csv_fields
from retailcast.runtime import broadcast_if_small, checkpoint

# Common string representations of a missing value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return file dimensions and missing and distinct counts per ``source_file`` and column.

    ``lines`` comes from ``exports.read_lines_with_position``. A file's header is its first
    non-empty line; any later line with a different field count is malformed. Values are
    pre-aggregated before the shuffle, so one large file parallelizes as well as many small ones.
    """
    lines = lines.filter(F.col("line_text") != "")
    headers = checkpoint(
        lines.groupBy("source_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.min_by("line_text", "place").alias("header"),
        )
        .select("source_file", "n_lines", csv_fields(F.col("header")).alias("names"))
        .withColumn("n_columns", F.size("names"))
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .drop("names")
    )
    join_keys = ["source_file", "n_columns", "index"]
    value_counts = (
        lines.select("source_file", csv_fields(F.col("line_text")).alias("fields"))
        .withColumn("n_columns", F.size("fields"))
        .select("*", F.posexplode_outer("fields").alias("index", "value"))
        .groupBy(*join_keys, "value")
        .count()
    )
    # The value counts include the header line, so subtract it.
    n_values = F.col("count") - (F.col("value") == F.col("column_name")).cast("int")
    is_missing = F.col("value").isin(*NULL_MARKERS)
    return (
        value_counts.join(broadcast_if_small(headers, headers.count()), join_keys)
        .groupBy(
            "source_file",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            "n_columns",
        )
        .agg(
            F.sum(n_values).alias("n_rows"),
            (F.max("n_lines") - 1 - F.sum(n_values)).alias("n_malformed"),
            total(F.when(is_missing, n_values)).alias("n_missing"),
            F.count_if(~is_missing & (n_values > 0)).alias("n_distinct"),
        )
    )
