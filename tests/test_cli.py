"""Tests for the command-line interface."""

from __future__ import annotations

import shutil

import pytest

from musterbook import cli
from musterbook.storage import StoredTable
from tests.extracts import write_extract
from tests.seven_people import TABLES
from tests.support import day, make_df, collect_rows


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> list[str]:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return [
        "--extract",
        write_extract(tmp_path / "extract", TABLES),
        "--today",
        "2022-04-15",
    ]


def test_report_writes_month_end_csv(source, tmp_path):
    cli.main(["report", str(tmp_path), "--format", "csv", "--no-fan-out", *source])
    (csv_path,) = tmp_path.glob(
        "March-2022/as_of=2022-03-31/output=North_Star_Cc-*/*.csv"
    )
    header, *rows = csv_path.read_text().splitlines()
    assert header.startswith("ofndr_num,age,") and len(rows) == 2


def test_run_writes_analysis_to_new_directory(spark, source, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "furlough_dates",
            "--as-of",
            "2022/3/30",
            "--output",
            output_dir,
            *source,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [
        (1, day("2023-05-01")),
        (7, day("2022-03-31")),
    ]


def test_audit_lists_and_restates_missing_month(spark, source, tmp_path):
    reports_dir, corrections_dir, audit_dir = (
        str(tmp_path / name) for name in ("sent", "corrected", "list")
    )
    cli.main(["report", reports_dir, *source])
    output_args = ["--restate-to", corrections_dir, "--output", audit_dir]
    cli.main(
        ["audit", reports_dir, "--first-month", "2022-02-01", *output_args, *source]
    )
    audit_rows = collect_rows(spark.read.parquet(audit_dir), "as_of", "status")
    assert audit_rows == [(day("2022-02-28"), "missing")] * 2
    assert {path.name for path in tmp_path.glob("corrected/*")} == {
        "February-2022",
        "audit",
    }


def test_lookup_uses_as_of_date_of_each_request(spark, source, tmp_path, capsys):
    requests_dir = str(tmp_path / "requests")
    make_df(spark, "ofndr_num bigint, as_of date", [(2, "2022-04-01")]).write.parquet(
        requests_dir
    )
    cli.main(["lookup", requests_dir, *source])
    stdout = capsys.readouterr().out
    assert "Palmer CC" in stdout and "Anchorage Jail" not in stdout


def test_sql_prints_parameterized_query_result(source, capsys):
    statement = "SELECT body_loc_desc FROM body_loc_cd WHERE loc_typ_cd = :kind"
    cli.main(["sql", statement, "--value", "kind", "P", *source])
    stdout = capsys.readouterr().out
    assert "FIELD OFFICE" in stdout and "PALMER" not in stdout


@pytest.mark.parametrize("job", cli.FEED_JOBS)
def test_each_feed_job_populates_its_table(spark, source, tmp_path, job):
    for table in ("ofndr_loc_hist", "dcpln_case"):
        (tmp_path / "feeds" / table).mkdir(parents=True)
        shutil.copy(
            tmp_path / "extract" / f"{table}.parquet", tmp_path / "feeds" / table
        )
    cli.main(["follow", str(tmp_path), job, str(tmp_path / "feeds"), *source])
    assert not StoredTable(spark, str(tmp_path / job)).read().isEmpty()


def test_loads_filing_and_assignment_batches(spark, source, tmp_path):
    (tmp_path / "lines.txt").write_text("1,3/8/2022\n")
    cli.main(["load-filings", str(tmp_path), str(tmp_path / "lines.txt")])
    cli.main(
        [
            "assignments",
            str(tmp_path),
            str(tmp_path / "extract" / "wrk_prog_assign.parquet"),
        ]
    )
    assert collect_rows(StoredTable(spark, str(tmp_path / "filings")).read()) == [
        (1, day("2022-03-08"))
    ]
    assert StoredTable(spark, str(tmp_path / "assignments")).read().count() == 4


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["table", "inmates"], "unknown source table 'inmates'"),
        (["run", "custody_spells", "--as-of", "2022-03-31"], "has no report date"),
        (["run", "roster", "--as-of", "31.3.2022"], "invalid"),
    ],
)
def test_invalid_arguments_exit_with_error_message(source, capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments, *source])
    assert message in capsys.readouterr().err


def test_extract_requires_today_option(source, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "roster", *source[:2]])
    assert "--today must say" in capsys.readouterr().err
