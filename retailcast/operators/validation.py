"""Data quality checks that enforce one valid report per store and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.columns import REPORTED_SALES, STORE, STORE_DAY_KEYS
from retailcast.functions.missing import all_not_null, total
from retailcast.runtime import task_count

CLEAN = "clean"
_EXACT_DUPLICATE = "exact_copy"
_DUPLICATES_PER_CHUNK = 1_000_000


def _explode_duplicate_numbers(chunk_size: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.least("count", F.lit(chunk_size))))


def _expand_overflow_duplicates(row_counts: DataFrame, chunk_size: int) -> DataFrame:
    """Regenerate duplicates beyond the first ``chunk_size``, repartitioning chunks across tasks."""
    remaining_counts = F.sequence(
        F.col("count") - chunk_size, F.lit(1), F.lit(-chunk_size)
    )
    return (
        row_counts.filter(F.col("count") > chunk_size)
        .withColumn("count", F.explode(remaining_counts))
        .repartition(task_count(row_counts.sparkSession))
        .withColumn("count", _explode_duplicate_numbers(chunk_size))
        .drop("count")
    )


def with_verdicts(
    reports: DataFrame, chunk_size: int = _DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Label each report with the first matching ``verdict``, without dropping any rows.

    - ``null_key``: the store or date is null.
    - ``missing_sales``: the sales value is null.
    - ``exact_copy``: an exact duplicate of another row. One occurrence is not flagged.
    - ``key_conflict``: a different remaining report has the same store and date.
    - ``clean``: none of the above.

    To avoid skew, identical rows are counted and then regenerated in chunks of at most
    ``chunk_size``, so no single task has to process every copy of a heavily duplicated row.
    """
    has_key = all_not_null(STORE_DAY_KEYS)
    is_complete = has_key & F.isnotnull(REPORTED_SALES)
    incomplete_df = reports.filter(~is_complete).withColumn(
        "verdict", F.when(has_key, "missing_sales").otherwise("null_key")
    )

    row_counts = reports.filter(is_complete).groupBy(*reports.columns).count()
    conflicting_keys = (
        row_counts.groupBy(*STORE_DAY_KEYS)
        .agg((F.sum("count") > F.max("count")).alias("has_other_version"))
        .filter("has_other_version")
        # Force a separate stage so that AQE can measure this side, then either broadcast it or
        # split a skewed store-day partition in the join below.
        .hint("rebalance")
    )
    verdict = (
        F.when(F.col("copy_no") > 1, _EXACT_DUPLICATE)
        .when(F.col("has_other_version"), "key_conflict")
        .otherwise(CLEAN)
    )
    complete_df = (
        row_counts.join(conflicting_keys, list(STORE_DAY_KEYS), "left")
        .withColumn("copy_no", _explode_duplicate_numbers(chunk_size))
        .select(*reports.columns, verdict.alias("verdict"))
    )
    overflow_df = _expand_overflow_duplicates(row_counts, chunk_size).withColumn(
        "verdict", F.lit(_EXACT_DUPLICATE)
    )
    return complete_df.unionByName(overflow_df).unionByName(incomplete_df)


def summarize_verdicts(df: DataFrame) -> DataFrame:
    """Return the row count, distinct store count and total sales per verdict."""
    return df.groupBy("verdict").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(STORE).alias("n_stores"),
        total(REPORTED_SALES).alias("net_sales"),
    )
