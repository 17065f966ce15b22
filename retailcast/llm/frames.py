"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.runtime import new_scratch_path


def _placeholder_names(df: DataFrame) -> list[str]:
    return [f"_input_{position}" for position in range(len(df.columns))]


def stash_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and rename the input columns to placeholders to avoid collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *_placeholder_names(df), *working_cols
    )


def restore_input_columns(
    df: DataFrame, input_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo ``stash_input_columns(input_df)``: return the input columns, then ``result_cols``."""
    input_cols = [
        (name, F.col(placeholder))
        for name, placeholder in zip(input_df.columns, _placeholder_names(input_df))
        if name.lower() not in result_cols
    ]
    names, values = zip(*input_cols, *result_cols.items())
    # Rename last, so a result expression cannot resolve a working column name to an output alias.
    return df.select(*(value.alias("_result") for value in values)).toDF(*names)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a regular column's expression into every filter on it, but not a generator's.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the Parquet output supports column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys`` using null-safe equality.

    A null-safe join does not share partitioning with an upstream or downstream aggregation. Each
    side gets its own shuffle, which lets adaptive query execution split skewed keys.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
