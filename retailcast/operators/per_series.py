"""Fit one small model per series, distributing the series across Spark tasks.

A task holds one series, or one bounded batch of them, at a time. A series has at most one row per
calendar day, so memory use does not grow with the number of stores or of raw reports.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailcast.columns import DATE, Keys
from retailcast.functions.history import collect_in_date_order
from retailcast.runtime import checkpoint, task_count

SERIES_PER_BATCH = 512

SeriesArrays = Mapping[str, np.ndarray]
Record = dict[str, Any]


def repartition_by_series(rows: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by the series keys into a fixed number of partitions.

    Otherwise, adaptive query execution coalesces partitions by byte size, a poor proxy for the
    cost of model fitting. Call this before any window function to avoid a second shuffle.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys) if keys else rows


def mask_test_values(rows: DataFrame, value: str) -> DataFrame:
    """Set ``value`` to null on ``is_test`` rows to prevent target leakage."""
    return rows.withColumn(
        value, F.when(~F.col("is_test"), F.col(value).cast("double"))
    )


def fit_per_series(
    rows: DataFrame,
    keys: Keys,
    inputs: Sequence[str],
    fit: Callable[[SeriesArrays], Iterable[Record]],
    result_ddl: str,
) -> DataFrame:
    """Call ``fit`` on each series and return its records, prefixed with the series' ``keys``.

    ``fit`` receives the keys, the date and ``inputs`` as arrays in date order, with null as NaN.
    ``result_ddl`` is the records' schema as a DDL string; fields missing from a record are null.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(DATE)
        key_values = {key: ordered[key][0].as_py() for key in keys}
        records = fit({name: ordered[name].to_numpy() for name in ordered.column_names})
        return pa.Table.from_pylist(
            [key_values | record for record in records], arrow_schema
        )

    projected = rows.select(*dict.fromkeys([*keys, DATE, *inputs]))
    return (
        repartition_by_series(projected, keys)
        .groupBy(*keys)
        .applyInArrow(fit_group, schema)
    )


def _repartition_into_batches(series: DataFrame, batch_size: int) -> DataFrame:
    """Repartition round-robin into the fewest batches that divide evenly across the cores."""
    series, cores = (
        checkpoint(series),
        series.sparkSession.sparkContext.defaultParallelism,
    )
    n_waves = max(1, math.ceil(series.count() / (cores * batch_size)))
    return series.repartition(cores * n_waves)


def fit_in_batches(
    rows: DataFrame,
    keys: Keys,
    inputs: Sequence[str],
    fit: Callable[[Sequence[SeriesArrays]], Iterable[Iterable[Record]]],
    result_ddl: str,
    batch_size: int = SERIES_PER_BATCH,
) -> DataFrame:
    """Like ``fit_per_series``, but for a ``fit`` that is cheaper per series when batched.

    ``fit`` receives the ``inputs`` of up to ``batch_size`` series and returns the records for each.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        series = [
            {
                name: days.values.field(name).to_numpy(zero_copy_only=False)
                for name in inputs
            }
            for days in batch["_days"]
        ]
        for index, records in enumerate(fit(series)):
            key_values = {key: batch[key][index].as_py() for key in keys}
            yield pa.RecordBatch.from_pylist(
                [key_values | row for row in records], arrow_schema
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in filter(len, batches):
            n_batches = math.ceil(len(series) / batch_size)
            for indices in np.array_split(np.arange(len(series)), n_batches):
                yield from fit_batch(series.take(indices))

    projected = repartition_by_series(
        rows.select(*dict.fromkeys([*keys, DATE, *inputs])), keys
    )
    series = projected.groupBy(*keys).agg(collect_in_date_order(*inputs).alias("_days"))
    series = (
        _repartition_into_batches(series, batch_size)
        if keys
        else series.where(F.size("_days") > 0)
    )
    return series.mapInArrow(fit_partition, schema)
