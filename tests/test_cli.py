"""Tests for the command-line interface."""

import shutil

import pytest

from retailcast import catalog
from retailcast.cli import main
from retailcast.sources.exports import EXPECTED_HEADER


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(catalog.discover_queries())


def test_run_executes_selected_stages_and_show_prints_output(
    spark, awkward_dir, tmp_path, capsys
):
    input_path = f"{awkward_dir}/fact_store_daily.parquet"
    stage_args = ["--stages", "baseline_leaderboard_job"]
    assert (
        main(["run", "--input", input_path, "--output", str(tmp_path), *stage_args])
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "_progress",
        "baseline_leaderboard_job",
    }
    assert (
        main(["show", str(tmp_path / "baseline_leaderboard_job"), "--rows", "1"]) == 0
    )
    assert "seasonal_naive_7" in capsys.readouterr().out


def test_period_options_apply_and_must_match_on_resume(
    spark, awkward_dir, tmp_path, capsys
):
    args = [
        "run",
        "--input",
        f"{awkward_dir}/fact_store_daily.parquet",
        "--output",
        str(tmp_path),
    ]
    assert main([*args, "--stages", "baseline_leaderboard_job", "--holdout", "21"]) == 0
    leaderboard_df = spark.read.parquet(
        str(tmp_path / "baseline_leaderboard_job" / "result")
    )
    assert {row.n_scored for row in leaderboard_df.collect()} == {21}
    assert main([*args, "--holdout", "21", "--horizon", "7", "--windows", "2"]) == 1
    assert "other settings" in capsys.readouterr().err


@pytest.mark.usefixtures("restores_store_codes")
def test_run_accepts_a_csv_file_with_store_codes(spark, tmp_path):
    lines = [
        f"{key},10" + "," * 12
        for key in ("S1,2024-01-01", "S1,2024-01-02", "S2,2024-01-02")
    ]
    (tmp_path / "reports.csv").write_text("\n".join([EXPECTED_HEADER, *lines]))
    path_args = ["--input", str(tmp_path / "reports.csv"), "--output", str(tmp_path)]
    assert main(["run", *path_args, "--store-codes", "--stages", "data_audit_job"]) == 0
    audit_df = spark.read.parquet(str(tmp_path / "data_audit_job" / "result"))
    assert audit_df.filter("check_name = 'missing_dates'").collect() == [
        ("missing_dates", "S2", 1, None)
    ]


def test_query_prints_and_writes_its_result(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "weekday_profile",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "Saturday" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_follow_processes_files_in_landing_directory(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{awkward_dir}/store_daily_feed.parquet", tmp_path / "in")
    path_args = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    assert main(["follow", "feed-audit", *path_args]) == 0
    assert "n_deliveries" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["query", "weekday_profile", "--data", str(tmp_path)]) == 1
    assert "Found neither" in capsys.readouterr().err
