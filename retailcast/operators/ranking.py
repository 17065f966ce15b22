"""Running totals and ranks over groups of any size, without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.columns import Keys
from retailcast.runtime import checkpoint


def with_running_count(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column], count: Column
) -> DataFrame:
    """Add per-group sums of ``count``: ``n_before`` over preceding rows, ``n_total`` over all rows.

    ``order_by`` must be unique within a group. The rows are evenly range-partitioned; each
    partition is summed independently and offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.struct(*keys, F.spark_partition_id().alias("slice_no"))
        )
    )
    window = Window.partitionBy(*(F.col("_slice")[key] for key in keys))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(count).alias("size"))
        .select(
            "_slice",
            (
                F.sum("size").over(window.orderBy("_slice.slice_no")) - F.col("size")
            ).alias("_offset"),
            F.sum("size").over(window).alias("n_total"),
        )
    )
    local_prefix_sum = (
        F.sum(count).over(Window.partitionBy("_slice").orderBy(*order_by)) - count
    )
    return (
        partitioned.join(offsets, "_slice")
        .withColumn("n_before", F.col("_offset") + local_prefix_sum)
        .drop("_slice", "_offset")
    )


def with_global_rank(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based rank over all rows, ordered by ``order_by``, which must be unique."""
    counted = with_running_count(rows, (), order_by, F.lit(1))
    return counted.select(*rows.columns, (F.col("n_before") + 1).alias(output_col))


def with_ntile(
    rows: DataFrame, order_by: Sequence[Column], n_buckets: int, output_col: str
) -> DataFrame:
    """Assign rows, ordered by ``order_by``, to buckets 1 to ``n_buckets`` of nearly equal size."""
    counted = with_running_count(rows, (), order_by, F.lit(1))
    bucket = F.floor(F.col("n_before") * n_buckets / F.col("n_total")) + 1
    return counted.select(*rows.columns, bucket.cast("int").alias(output_col))


def with_rank_in_series(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per series. Intended for small groups, e.g. models or features."""
    return rows.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
