"""Data quality checks for daily reports. Duplicate rows and rows with null keys are included."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import CHAIN_KEYS, DATE, REPORTED_SALES, STORE, STORE_DAY_KEYS
from retailcast.functions.calendar import date_fields, day_name
from retailcast.functions.missing import quote_identifier, total
from retailcast.functions.parsing import is_blank, parse_double
from retailcast.functions.windows import series_row_number
from retailcast.operators.calendar import with_holidays
from retailcast.operators.describe import describe
from retailcast.runtime import broadcast_if_small, checkpoint, run_in_parallel

# Maps each sales summary statistic to its subject label in the audit report.
_SUMMARY_SUBJECTS = {
    "n_values": "count",
    "mean_value": "mean",
    "std_value": "std",
    "min_value": "min",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max_value": "max",
}


def shape_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``column_count`` and ``column_names``."""
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
    ]


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row with the table's shape, date range and a map of ``null_counts`` by column."""
    null_count_entries = [
        F.struct(F.lit(name), F.count_if(F.isnull(quote_identifier(name))))
        for name in df.columns
    ]
    return df.agg(
        *shape_aggregates(df),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_distinct(DATE).alias("distinct_dates"),
        F.map_from_entries(F.array(*null_count_entries)).alias("null_counts"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null values in each column."""
    return table_profile(df).select(
        F.explode("null_counts").alias("column_name", "n_missing")
    )


def distinct_counts(reports_df: DataFrame) -> DataFrame:
    """Return one row with the ``distinct_dates`` and ``distinct_stores`` counts."""
    return reports_df.agg(
        F.count_distinct(DATE).alias("distinct_dates"),
        F.count_distinct(STORE).alias("distinct_stores"),
    )


def store_coverage(reports_df: DataFrame) -> DataFrame:
    """Count distinct dates and duplicates (rows beyond the first per date) for each store.

    Rows with a null store form their own group.
    """
    return (
        reports_df.groupBy(*STORE_DAY_KEYS)
        .count()
        .groupBy(STORE)
        .agg(
            F.count(DATE).alias("n_dates"), F.sum(F.col("count") - 1).alias("n_surplus")
        )
    )


def coverage_totals(coverage_df: DataFrame) -> DataFrame:
    """Aggregate ``store_coverage`` output into ``distinct_stores`` and ``duplicate_keys``."""
    return coverage_df.agg(
        F.count(STORE).alias("distinct_stores"),
        total("n_surplus").alias("duplicate_keys"),
    )


def find_stores_with_missing_dates(
    coverage_df: DataFrame, profile_df: DataFrame
) -> DataFrame:
    """Return stores with fewer distinct dates than the full table, with ``n_missing`` for each."""
    n_missing = profile_df.select("distinct_dates").scalar() - F.col("n_dates")
    missing_counts_df = coverage_df.filter(F.isnotnull(STORE)).select(
        STORE, n_missing.alias("n_missing")
    )
    return missing_counts_df.filter(F.col("n_missing") > 0)


def _finding_struct(
    check: str,
    subject: Column | str = "all",
    number: str | None = None,
    date: str | None = None,
) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(subject).cast("string").alias("subject"),
        (F.col(number) if number else F.lit(None)).cast("double").alias("num_value"),
        (F.col(date) if date else F.lit(None)).cast("date").alias("date_value"),
    )


def _explode_findings(df: DataFrame, *findings: Column) -> DataFrame:
    return df.select(F.inline(F.array(*findings)))


def audit_report(reports_df: DataFrame) -> DataFrame:
    """Return all check results in long format: ``check_name``, ``subject`` and a number or date."""
    profile_df, coverage_df, sales_stats_df = run_in_parallel(
        reports_df.sparkSession,
        lambda: checkpoint(table_profile(reports_df)),
        lambda: checkpoint(store_coverage(reports_df)),
        lambda: checkpoint(describe(reports_df, REPORTED_SALES)),
    )
    sections = [
        _explode_findings(
            profile_df,
            *(
                _finding_struct(n, number=n)
                for n in ("row_count", "column_count", "distinct_dates")
            ),
            *(_finding_struct(n, date=n) for n in ("first_date", "last_date")),
        ),
        _explode_findings(
            coverage_totals(coverage_df),
            *(
                _finding_struct(n, number=n)
                for n in ("distinct_stores", "duplicate_keys")
            ),
        ),
        _explode_findings(
            profile_df.select(F.explode("null_counts")),
            _finding_struct("missing_values", F.col("key"), "value"),
        ),
        _explode_findings(
            sales_stats_df,
            *(
                _finding_struct("sales_summary", subject, n)
                for n, subject in _SUMMARY_SUBJECTS.items()
            ),
        ),
        _explode_findings(
            find_stores_with_missing_dates(coverage_df, profile_df),
            _finding_struct("missing_dates", F.col(STORE), "n_missing"),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def find_duplicate_store_days(reports_df: DataFrame) -> DataFrame:
    """Return store-days with multiple rows. ``n_versions`` is 1 if all are exact duplicates."""
    return (
        reports_df.groupBy(*reports_df.columns)
        .count()
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.sum("count").alias("n_rows"),
            (F.sum("count") - 1).alias("n_surplus"),
            F.count("*").alias("n_versions"),
            F.min(REPORTED_SALES).alias("min_sales"),
            F.max(REPORTED_SALES).alias("max_sales"),
        )
        .filter(F.col("n_rows") > 1)
    )


def find_date_gaps(reports_df: DataFrame) -> DataFrame:
    """Return each store's missing date ranges, considering only dates present in the table."""
    dates_df = reports_df.filter(F.isnotnull(DATE)).select(DATE).distinct()
    date_index_df = checkpoint(
        dates_df.withColumn("day_no", series_row_number(CHAIN_KEYS))
    )
    n_dates = date_index_df.count()
    date_lookup_df = broadcast_if_small(date_index_df, n_dates)

    # Null dates map to day 0, so a store with only null dates has one gap covering all dates.
    store_days_df = (
        reports_df.filter(F.isnotnull(STORE))
        .select(*STORE_DAY_KEYS)
        .distinct()
        .join(date_lookup_df, DATE, "left")
        .select(STORE, F.zeroifnull("day_no").alias("day_no"))
    )
    day = F.col("day_no")
    store_window = Window.partitionBy(STORE).orderBy("day_no")
    leading_gap = F.struct(F.lit(1).alias("first"), (day - 1).alias("last"))
    next_gap = F.struct(
        (day + 1).alias("first"),
        (F.lead(day, 1, n_dates + 1).over(store_window) - 1).alias("last"),
    )
    candidate_gaps = F.array(
        F.when(F.row_number().over(store_window) == 1, leading_gap), next_gap
    )
    gaps_df = (
        store_days_df.select(STORE, candidate_gaps.alias("gaps"))
        .select(STORE, F.inline("gaps"))
        .withColumn("n_missing", (F.col("last") - F.col("first") + 1).cast("bigint"))
        .filter(F.col("n_missing") > 0)
        .withColumn(
            "store_total_missing", F.sum("n_missing").over(Window.partitionBy(STORE))
        )
    )
    return (
        gaps_df.join(date_lookup_df.toDF("gap_start", "first"), "first")
        .join(date_lookup_df.toDF("gap_end", "last"), "last")
        .select(STORE, "gap_start", "gap_end", "n_missing", "store_total_missing")
    )


def calendar_mismatches(reports_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Return each date's expected calendar fields and counts of null or mismatched values."""
    expected_fields = date_fields(DATE)

    def count_mismatches(field: str, expected: Column | int) -> Column:
        return F.count_if(~F.col(field).eqNullSafe(expected))

    # Count mismatches for both holiday flag values so the calendar join can run after aggregation.
    daily_counts_df = (
        reports_df.filter(F.isnotnull(DATE))
        .groupBy(DATE)
        .agg(
            F.count("*").alias("n_rows"),
            count_mismatches("day_of_week", expected_fields["day_of_week"]).alias(
                "n_wrong_weekday"
            ),
            count_mismatches("month_num", expected_fields["month_num"]).alias(
                "n_wrong_month"
            ),
            F.array(
                count_mismatches("is_holiday", 0), count_mismatches("is_holiday", 1)
            ).alias("n_not"),
        )
    )
    return with_holidays(
        daily_counts_df.withColumns(expected_fields), holidays_df, DATE
    ).select(
        DATE,
        day_name(F.col("day_of_week")).alias("day_name"),
        *expected_fields,
        "is_holiday",
        "n_rows",
        "n_wrong_weekday",
        "n_wrong_month",
        F.get("n_not", "is_holiday").alias("n_wrong_holiday"),
    )


def coercion_report(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count blank, numeric and unparseable values in each string column.

    Also reports each column's mean before and after filling nulls with zero.
    """
    parsed_df = raw_df.select(
        *(parse_double(F.col(name)).alias(name) for name in columns),
        *(is_blank(F.col(name)).alias(f"{name}_blank") for name in columns),
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(f"{name}_blank").alias("n_empty"),
            F.count(name).alias("n_parsed"),
            F.sum(name).alias("summed"),
        )
        for name in columns
    ]
    stats_df = parsed_df.agg(F.count("*").alias("n_all"), F.inline(F.array(*summaries)))
    return stats_df.select(
        "column_name",
        "n_empty",
        "n_parsed",
        (F.col("n_all") - F.col("n_empty") - F.col("n_parsed")).alias("n_failed"),
        F.try_divide("summed", "n_parsed").alias("mean_parsed"),
        F.try_divide(F.zeroifnull("summed"), "n_all").alias("mean_filled"),
    )
