"""Read raw CSV exports of the daily report line by line so that malformed records are retained.

An export has a header and 15 fields per line: the report's columns in order, then a remark.
Line reading and parsing support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from retailcast.columns import STORE, STORE_DAY_KEYS
from retailcast.functions.missing import all_not_null
from retailcast.functions.parsing import QUOTED_FIELD, csv_fields, parse_as
from retailcast.sources.schemas import DAILY_REPORT, EXPORT_HEADINGS, REPORT_COLUMNS

EXPECTED_HEADER = ",".join(EXPORT_HEADINGS.values())

_REFUSED = "is_refused"
_TEXT_FIELDS = ", ".join(f"{name} string" for name in EXPORT_HEADINGS)
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
_FIELD_PATTERN = rf' *+(?:{QUOTED_FIELD} *+|(?!")[^,]*+)'
_WELL_FORMED_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_HEADINGS) - 1}}}\z"
)


def restore_files(archive: DataFrame, folder: str) -> None:
    """Restore CSV files from archived lines (``file_id``, ``line_no``, ``line_text``).

    Output is partitioned by ``file_id``. A large export is split across tasks into consecutive
    part files.
    """
    sort_cols = ("file_id", "line_no")
    lines = (
        archive.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("line_no")
    )
    lines.write.partitionBy("file_id").text(folder)


def _read(
    reader: DataFrameReader | DataStreamReader, folder: str, *extra_cols: Column
) -> DataFrame:
    raw_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return raw_df.select(
        F.regexp_replace("_metadata.file_path", r"/part-[^/]*\z", "").alias(
            "source_file"
        ),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
        *extra_cols,
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files under ``folder`` into ``source_file`` and ``line_text`` columns.

    All ``part-*`` files in the same subdirectory are treated as a single source file.
    """
    return _read(reader, folder)


def read_lines_with_position(reader: DataFrameReader, folder: str) -> DataFrame:
    """Like ``read_lines``, but add a ``place`` sort key that orders lines within a source file."""
    split_cols = ("_metadata.file_path", "_metadata.file_block_start")
    return _read(
        reader,
        folder,
        F.struct(*split_cols, F.monotonically_increasing_id()).alias("place"),
    )


def _is_header() -> Column:
    return F.col("line_text").startswith(f"{EXPORT_HEADINGS['store_id']},")


def check_headers(lines: DataFrame) -> DataFrame:
    """Report whether each source file has a header and all its headers match the expected one."""
    header = F.when(_is_header(), F.translate("line_text", ' "', "")).alias("header")
    unexpected_header = F.min(F.nullif("header", F.lit(EXPECTED_HEADER)))
    return (
        lines.groupBy("source_file", header)
        .count()
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("n_lines"),
            ((F.count("header") > 0) & unexpected_header.isNull()).alias("header_ok"),
            unexpected_header.alias("unexpected_header"),
        )
    )


def flag_rejected_files(lines: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Flag lines whose ``source_file`` is in ``rejected_files`` so ``parse_lines`` rejects them."""
    flags = rejected_files.select("source_file", F.lit(True).alias(_REFUSED))
    return lines.join(flags, "source_file", "left")


def split_fields(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, add ``is_well_shaped`` and split valid CSV into ``fields``."""
    text = F.col("line_text")
    # Replace control characters: the CSV parser would trim them like spaces and hide corruption.
    sanitized_text = F.regexp_replace(text, r"\p{Cntrl}", "?")
    fields = F.from_csv(
        F.when(F.col("is_well_shaped"), sanitized_text), _TEXT_FIELDS, _CSV_OPTIONS
    )
    return (
        lines.filter((text != "") & ~_is_header())
        .withColumn("is_well_shaped", text.rlike(_WELL_FORMED_LINE_PATTERN))
        .withColumn("fields", fields)
    )


def _is_accepted() -> Column:
    return F.col("line_status") == "ok"


def parse_lines(
    lines: DataFrame, allow_overflow: bool = False, store_codes: bool = False
) -> DataFrame:
    """Parse lines into typed columns and a ``line_status``: bad_header, bad_shape, bad_key or ok.

    Only the store ID and date must be valid; unparseable measures become null. Values that
    overflow a double also become null, or infinite with ``allow_overflow``. The source file and
    raw text are retained only for rejected lines. With ``store_codes``, store IDs may be any
    non-empty string.
    """
    typed_df = split_fields(lines).withColumns(
        {
            field.name: parse_as(
                F.col(f"fields.{field.name}"), field.dataType, allow_overflow
            )
            for field in DAILY_REPORT
        }
    )
    if store_codes:
        typed_df = typed_df.withColumn(
            STORE, F.nullif(csv_fields(F.col("line_text"))[0], F.lit(""))
        )
    status = (
        F.when(
            F.col(_REFUSED) if _REFUSED in lines.columns else F.lit(False), "bad_header"
        )
        .when(~F.col("is_well_shaped"), "bad_shape")
        .when(~all_not_null(STORE_DAY_KEYS), "bad_key")
        .otherwise("ok")
    )
    raw_cols = (
        F.when(~_is_accepted(), F.col(name)).alias(name) for name in lines.columns
    )
    return typed_df.withColumn("line_status", status).select(
        "line_status", *REPORT_COLUMNS, *raw_cols
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed report columns of lines that passed validation."""
    return parsed_df.filter(_is_accepted()).select(*REPORT_COLUMNS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the source file, raw text and rejection reason of each rejected line."""
    return parsed_df.filter(~_is_accepted()).select(
        "source_file", "line_text", "line_status"
    )
