"""Tests for loading reports and CSV exports, and for the outputs that ingestion jobs write."""

import datetime
from pathlib import Path

import pandas as pd
import pytest

from retailcast.plans import chain_jobs, loading, patterns, quality
from retailcast.plans.inputs import load_daily_reports, load_store_sales
from retailcast.sources.exports import EXPECTED_HEADER
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.schemas import EXPORT_HEADINGS, SchemaError
from retailcast.sources.tables import STORE_CODES_SETTING, read_reports
from tests.support import assert_same_rows, table

VALID_LINE = "7,2024-01-01,10.5,3,0.1,0.2,0.3,400,5,0,60,0,0,1,"


def test_csv_is_read_by_column_name(spark, sample_dir, tmp_path):
    source_pdf = pd.read_parquet(f"{sample_dir}/fact_store_daily.parquet")
    export_pdf = source_pdf.rename(columns=EXPORT_HEADINGS).assign(
        Region='a "quoted", name'
    )
    export_pdf[sorted(export_pdf)].to_csv(
        tmp_path / "fact_store_daily.csv", index=False
    )
    assert_same_rows(
        table(load_daily_reports(spark, str(tmp_path))),
        table(load_daily_reports(spark, sample_dir)),
    )


def test_parquet_columns_are_cast_to_schema_types(spark, tmp_path):
    values = dict.fromkeys(EXPORT_HEADINGS.values(), [1])
    values |= {
        "Date": [pd.Timestamp("2024-01-01 23:30").as_unit("us")],
        "TempC": ["warm"],
    }
    pd.DataFrame(values).to_parquet(tmp_path / "reports", coerce_timestamps="us")
    (row,) = read_reports(spark, str(tmp_path / "reports")).collect()
    assert (row.sale_date, row.store_net_sales, row.temp_c) == (
        datetime.date(2024, 1, 1),
        1.0,
        None,
    )


def test_audit_reports_unparseable_values_without_failing(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = [
        EXPECTED_HEADER,
        VALID_LINE,
        VALID_LINE.replace("10.5", "n/a"),
        "8,yesterday",
    ]
    (tmp_path / "fact_store_daily.csv").write_text("\n".join(lines))
    out = OutputFolder(spark, str(tmp_path / "out"))
    report_df = chain_jobs.data_audit_job(spark, str(tmp_path), out.root)
    assert report_df.where("subject = 'store_net_sales'").first().num_value == 2
    unparseable_df = out.read("unreadable_values").where("n_values > 0")
    assert dict(unparseable_df.collect()) == {"sale_date": 1, "store_net_sales": 1}


def test_audit_covers_all_source_columns(spark, tmp_path):
    header = EXPECTED_HEADER.replace("Remark", "Mgr. `note`")
    (tmp_path / "fact_store_daily.csv").write_text(
        f"{header}\n{VALID_LINE}\n{VALID_LINE}fine"
    )
    assert quality.audit_shape(spark, str(tmp_path)).collect() == [(2, 15, header)]
    null_counts = dict(quality.audit_null_counts(spark, str(tmp_path)).collect())
    assert (
        len(null_counts) == 15
        and null_counts["Mgr. `note`"] == sum(null_counts.values()) == 1
    )
    report = {
        row[:2]: row[2]
        for row in chain_jobs.data_audit_job(spark, str(tmp_path)).collect()
    }
    assert (report["column_count", "all"], report["missing_values", "Mgr. `note`"]) == (
        15,
        1,
    )


def test_detects_alphanumeric_store_codes(spark, tmp_path):
    lines = [
        EXPECTED_HEADER,
        "S00" + VALID_LINE,
        "S01" + VALID_LINE,
        "S00" + VALID_LINE,
    ]
    (tmp_path / "fact_store_daily.csv").write_text("\n".join(lines))
    sales_df = load_store_sales(spark, str(tmp_path)).select("store_id", "net_sales")
    assert dict(sales_df.collect()) == {"S007": 21, "S017": 10.5}


@pytest.mark.usefixtures("restores_store_codes")
def test_store_codes_setting_applies_to_all_tables(spark, tmp_path):
    spark.conf.set(STORE_CODES_SETTING, "true")
    (tmp_path / "fact_store_daily.csv").write_text(
        f"{EXPECTED_HEADER}\nS{VALID_LINE}\n0{VALID_LINE}"
    )
    stores_pdf = pd.DataFrame(
        {"store_id": ["S7", "07"], "region_name": ["north", "south"]}
    )
    stores_pdf.to_parquet(tmp_path / "dim_store.parquet")
    regions_df = patterns.region_daily_drivers(spark, str(tmp_path)).select(
        "region_name", "n_stores"
    )
    assert dict(regions_df.collect()) == {"north": 1, "south": 1}


def test_missing_reports_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_store_daily.parquet"):
        load_daily_reports(spark, str(tmp_path))


def test_ingest_quarantines_bad_lines_validates_headers_and_is_idempotent(
    spark, tmp_path, caplog
):
    # Synthetic lines, deliberately malformed.
    bad_lines = {
        "7,2024-01-01": "bad_shape",
        VALID_LINE + '"never closed': "bad_shape",
        VALID_LINE.replace("01-01", "02-30"): "bad_key",
        "7.0" + VALID_LINE[1:]: "bad_key",
    }
    contents = {
        "windows.csv": "\ufeff"
        + "\r\n".join([EXPECTED_HEADER, VALID_LINE, "", *bad_lines]),
        "renamed.csv": "\n".join(
            [EXPECTED_HEADER.replace("TempC", "TempF"), VALID_LINE]
        ),
        "headless.csv": VALID_LINE + '12" pizza',
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    out = OutputFolder(spark, str(tmp_path / "out"))
    for _ in range(2):
        assert loading.ingest_exports(str(tmp_path / "in"), out).count() == 7
    assert list(table(out.read("reports")).store_net_sales) == [10.5] * 3
    assert (
        dict(out.read("quarantine").select("line_text", "line_status").collect())
        == bad_lines
    )
    headers = {
        Path(row.source_file).name: row.header_ok
        for row in out.read("headers").collect()
    }
    assert headers == {"windows.csv": True, "renamed.csv": False, "headless.csv": False}
    assert "2 files lack the expected header" in caplog.text

    loading.ingest_exports(str(tmp_path / "in"), out, strict_headers=True)
    bad_header_rows = (
        out.read("quarantine").where("line_status = 'bad_header'").collect()
    )
    assert sorted(Path(row.source_file).name for row in bad_header_rows) == [
        "headless.csv",
        "renamed.csv",
    ]
    assert out.read("reports").count() == 1


def test_reconstructed_exports_preserve_headers(spark, awkward_dir, tmp_path):
    loading.csv_ingest_job(spark, awkward_dir, str(tmp_path))
    assert (
        list(table(OutputFolder(spark, str(tmp_path)).read("headers")).header_ok)
        == [True] * 4
    )


def test_validation_routes_all_rows_and_deduplicates_clean_output(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quality.fact_validation_gate(spark, awkward_dir, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    reports_df = load_daily_reports(spark, awkward_dir)
    clean_df = out.read("reports/route=clean")
    quarantined_df = out.read("reports/route=quarantine")
    assert_same_rows(
        table(clean_df.union(quarantined_df).drop("verdict")), table(reports_df)
    )
    assert not table(clean_df).duplicated(["store_id", "sale_date"]).any()
    assert "clean" not in set(table(quarantined_df).verdict)


def test_does_not_overwrite_directory_not_written_by_a_job(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not written by a job"):
        quality.fact_validation_gate(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "reports" / "notes.txt").read_text() == "keep me"


def test_validation_rejects_column_type_mismatch(spark, awkward_dir, tmp_path):
    reports_df = load_daily_reports(spark, awkward_dir)
    invalid_df = reports_df.withColumn("temp_c", reports_df.temp_c.cast("string"))
    with pytest.raises(SchemaError, match="temp_c is string, not double"):
        quality.validate_reports(invalid_df, OutputFolder(spark, str(tmp_path)))
