"""Load input tables with their declared schemas, replacing NaN with null."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from retailcast.columns import STORE
from retailcast.functions.missing import nan_to_null
from retailcast.functions.parsing import is_blank, parse_as
from retailcast.sources import files
from retailcast.sources.schemas import (
    DAILY_REPORT,
    DAILY_REPORT_WITH_STORE_CODES,
    EXPORT_HEADINGS,
    REPORT_COLUMNS,
    TABLES,
    require_columns,
    with_store_codes,
)

STORE_CODES_SETTING = "spark.retailcast.storeCodes"

# Suffixes that spreadsheet and DataFrame tools add without changing the value: 12.0 for the
# integer 12, and a time of day after a date.
_ZERO_FRACTION_PATTERN = r"\.0* *\z"
_TIME_OF_DAY_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(:[0-9.]+)? *\z"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def _has_store_codes(spark: SparkSession) -> bool:
    return spark.conf.get(STORE_CODES_SETTING, "false").lower() == "true"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory with its declared schema."""
    schema = with_store_codes(TABLES[name]) if _has_store_codes(spark) else TABLES[name]
    return replace_nan_with_null(
        spark.read.schema(schema).parquet(table_path(data_dir, name))
    )


def reports_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the daily reports in a data directory, preferring Parquet over CSV."""
    candidates = [
        table_path(data_dir, "fact_store_daily", fmt) for fmt in ("parquet", "csv")
    ]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {' nor '.join(candidates)}")


def read_source_file(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read all columns of a CSV or Parquet source, keeping their original names.

    Without ``file_format``, a path ending in ``.csv`` (compressed or not) is read as CSV and any
    other as Parquet.
    """
    if file_format is None:
        file_format = (
            "csv" if re.search(r"\.csv(\.\w+)?/?$", path, re.IGNORECASE) else "parquet"
        )
    if file_format == "csv":
        return spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return spark.read.format(file_format).load(path)


def read_raw_reports(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read reports without casting, renaming the 14 report columns to their canonical names.

    Columns are matched by canonical name or export header, ignoring case and order; extra
    columns keep their names. Raises ``SchemaError`` if a report column is missing.
    """
    raw_df = read_source_file(spark, path, file_format)
    canonical_names = {
        alias.lower(): name
        for name in REPORT_COLUMNS
        for alias in (name, EXPORT_HEADINGS[name])
    }
    names = [
        canonical_names.get(header.strip().lower(), header) for header in raw_df.columns
    ]
    require_columns(names, REPORT_COLUMNS, path)
    return raw_df if names == raw_df.columns else raw_df.toDF(*names)


def _cast_field(field: StructField, source_type: DataType) -> Column:
    column = F.col(field.name)
    if not isinstance(source_type, StringType):
        return column.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        column = F.regexp_replace(column, _ZERO_FRACTION_PATTERN, "")
    elif isinstance(field.dataType, DateType):
        column = F.regexp_replace(column, _TIME_OF_DAY_PATTERN, "")
    return parse_as(column, field.dataType)


def _build_cast_expressions(raw_df: DataFrame, schema: StructType) -> dict[str, Column]:
    source_types = {field.name: field.dataType for field in raw_df.schema}
    return {
        field.name: _cast_field(field, source_types[field.name])
        for field in schema
        if source_types[field.name] != field.dataType
    }


def infer_report_schema(raw_df: DataFrame) -> StructType:
    """Return the report schema, using store codes if configured or if no store id is numeric.

    The scan stops at the first numeric id, so it is cheap when store ids are numeric.
    """
    numeric_id = _build_cast_expressions(raw_df, DAILY_REPORT).get(STORE)
    has_codes = _has_store_codes(raw_df.sparkSession) or (
        numeric_id is not None
        and raw_df.filter(numeric_id.isNotNull()).isEmpty()
        and not raw_df.isEmpty()
    )
    return DAILY_REPORT_WITH_STORE_CODES if has_codes else DAILY_REPORT


def cast_report_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the report columns to their declared types; values that fail to cast become null.

    Extra columns are not cast.
    """
    cast_exprs = _build_cast_expressions(raw_df, schema)
    return replace_nan_with_null(
        raw_df.withColumns(cast_exprs) if cast_exprs else raw_df
    )


def unreadable_values(raw_df: DataFrame, schema: StructType) -> DataFrame | None:
    """Count the values in each column that ``cast_report_columns`` cannot cast.

    Returns None, without scanning the data, if every column already has its declared type.
    """
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(expr.isNull() & ~is_blank(F.col(name).cast("string"))).alias(
                "n_values"
            ),
        )
        for name, expr in _build_cast_expressions(raw_df, schema).items()
    ]
    return raw_df.select(F.inline(F.array(*counts))) if counts else None


def read_reports(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read daily store reports from CSV or Parquet, matching columns by name and casting them."""
    raw_df = read_raw_reports(spark, path, file_format).select(*REPORT_COLUMNS)
    return cast_report_columns(raw_df, infer_report_schema(raw_df))
