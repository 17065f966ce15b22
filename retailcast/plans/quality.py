"""Data quality checks, drill-downs and validation for the daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.operators import audit
from retailcast.operators.validation import CLEAN, summarize_verdicts, with_verdicts
from retailcast.plans.chain_history import ChainHistory
from retailcast.plans.inputs import load_daily_reports
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.schemas import DAILY_REPORT, require_schema
from retailcast.sources.tables import (
    read_source_file,
    read_raw_reports,
    read_table,
    reports_path,
    table_path,
    replace_nan_with_null,
)


def audit_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of the reports as stored."""
    raw_reports = read_source_file(spark, reports_path(spark, data_dir))
    return raw_reports.agg(*audit.shape_aggregates(raw_reports))


def audit_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest report dates."""
    return audit.table_profile(load_daily_reports(spark, data_dir)).select(
        "first_date", "last_date"
    )


def audit_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per report column, including columns outside the declared schema."""
    return audit.null_counts(ChainHistory.load(spark, data_dir).all_columns)


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate reports, excluding the first occurrence of each store-day key."""
    coverage = audit.store_coverage(load_daily_reports(spark, data_dir))
    return audit.coverage_totals(coverage).select("duplicate_keys")


def audit_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates and stores in the reports."""
    return audit.distinct_counts(load_daily_reports(spark, data_dir))


def audit_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores missing dates that other stores reported, with the missing date count."""
    reports = load_daily_reports(spark, data_dir)
    return audit.find_stores_with_missing_dates(
        audit.store_coverage(reports), audit.table_profile(reports)
    )


def duplicate_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate store-days, distinguishing exact duplicates from conflicting records."""
    return audit.find_duplicate_store_days(load_daily_reports(spark, data_dir))


def store_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading dates missing from each store's reports."""
    return audit.find_date_gaps(load_daily_reports(spark, data_dir))


def calendar_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekday, month and holiday flag mismatches against the calendar, per date."""
    holidays = read_table(spark, data_dir, "holiday_calendar")
    return audit.calendar_mismatches(load_daily_reports(spark, data_dir), holidays)


def validate_reports(reports: DataFrame, out: OutputFolder) -> DataFrame:
    """Write each report with its validation status (``verdict``) and return totals per status.

    Valid rows go to the ``reports/route=clean`` partition, the rest to ``reports/route=quarantine``.
    A single write produces both partitions, so a rerun overwrites them together.
    """
    require_schema(reports, DAILY_REPORT, "The daily report table")
    validated = with_verdicts(
        replace_nan_with_null(reports.select(*DAILY_REPORT.names))
    )
    route = F.when(F.col("verdict") == CLEAN, CLEAN).otherwise("quarantine")
    return summarize_verdicts(
        out.write("reports", validated.withColumn("route", route), ["route"])
    )


def fact_validation_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep one valid report per store-day and quarantine the rest with a rejection reason."""
    raw_reports = read_raw_reports(spark, table_path(data_dir, "fact_store_daily"))
    return validate_reports(raw_reports, OutputFolder.at(spark, output_dir))
