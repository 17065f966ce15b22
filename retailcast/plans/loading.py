"""Ingest CSV exports and upsert late-arriving or corrected reports into existing tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.columns import STORE_KEYS, STORE_DAY_KEYS
from retailcast.operators import revisions
from retailcast.operators.audit import coercion_report
from retailcast.operators.export_audit import audit_files
from retailcast.operators.features import with_history_features
from retailcast.plans.inputs import (
    load_daily_reports,
    restore_exports,
    load_store_sales,
)
from retailcast.runtime import broadcast_if_small, cached
from retailcast.sources import exports
from retailcast.sources.keyed_table import KeyedTable
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.schemas import REPORT_COLUMNS
from retailcast.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_exports(
    export_dir: str, out: OutputFolder, strict_headers: bool = False
) -> DataFrame:
    """Ingest a directory of CSV exports, writing ``reports``, ``quarantine`` and ``headers``.

    Returns one row per data line, with its ``line_status`` and, if accepted, its typed values.
    Fields are parsed by position, so a file without the expected header may be misread. Such files
    trigger a warning, and with ``strict_headers`` their lines are quarantined as 'bad_header'.
    """
    lines = exports.read_lines(out.spark.read, export_dir)
    headers = out.write("headers", exports.check_headers(lines))
    invalid_headers = headers.filter(~F.col("header_ok"))
    n_invalid_files = invalid_headers.count()
    if strict_headers:
        lines = exports.flag_rejected_files(
            lines, broadcast_if_small(invalid_headers, n_invalid_files)
        )
    with cached(exports.parse_lines(lines)) as parsed:
        tables = out.write_all(
            reports=exports.accepted_rows(parsed),
            quarantine=exports.rejected_lines(parsed),
        )
    if n_invalid_files:
        log.warning(
            "%d files lack the expected header; see %s",
            n_invalid_files,
            out.path("headers"),
        )
    accepted = tables["reports"].select(F.lit("ok").alias("line_status"), "*")
    rejected = tables["quarantine"].select("line_status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def csv_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived CSV exports into a typed table, quarantining invalid lines."""
    return ingest_exports(
        restore_exports(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def raw_export_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count columns, rows, missing and distinct values per archived export, using its header."""
    report = audit_files(
        exports.read_lines_with_position(spark.read, restore_exports(spark, data_dir))
    )
    file_id = (
        F.substring_index("source_file", "file_id=", -1).cast("bigint").alias("file_id")
    )
    out = OutputFolder.at(spark, output_dir)
    return out.write(RESULT, report.select(file_id, "*").drop("source_file"))


def csv_numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-numeric values and the impact of zero-filling per measure in archived exports."""
    lines = exports.split_fields(read_table(spark, data_dir, "store_daily_csv"))
    measures = [name for name in REPORT_COLUMNS if name not in STORE_DAY_KEYS]
    return coercion_report(lines.filter("is_well_shaped").select("fields.*"), measures)


def merge_feed(table: KeyedTable, feed: DataFrame) -> None:
    """Upsert the latest feed message for each store-day into a report table."""
    table.upsert(
        revisions.with_row_action(table.read(), revisions.get_latest_messages(feed))
    )


def fact_upsert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reports to a table, upsert the feed, and return the merged table.

    ``row_action`` is 'kept' for rows from the initial load, and 'replaced' or 'inserted' for upserts.
    """
    out = OutputFolder.at(spark, output_dir)
    feed = read_table(spark, data_dir, "store_daily_feed")
    initial_reports = load_daily_reports(spark, data_dir).withColumn(
        "row_action", F.lit("kept")
    )
    table = KeyedTable(spark, out.claim("reports"), initial_reports.schema)
    table.overwrite(initial_reports)
    out.write("quarantine", revisions.get_null_key_messages(feed))
    merge_feed(table, feed)
    return table.read()


def refresh_features(table: KeyedTable, feed: DataFrame) -> None:
    """Update a store feature table from ``feed``. Idempotent: replaying a feed writes nothing."""
    table.upsert(revisions.compute_feature_updates(table.read(), feed))


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lag and rolling features per store, then update only the rows affected by the feed."""
    out = OutputFolder.at(spark, output_dir)
    features = with_history_features(load_store_sales(spark, data_dir), STORE_KEYS)
    table = KeyedTable(spark, out.claim("features"), features.schema)
    table.overwrite(features)
    refresh_features(table, read_table(spark, data_dir, "store_daily_feed"))
    return table.read()
