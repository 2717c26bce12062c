"""Tests for auditing and restating exported reports after the source data changes."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from musterbook import institutional_report, jobs
from musterbook.jobs.month_end import read_report_for_date
from musterbook.storage import StoredTable
from tests.seven_people import TABLES
from tests.support import day, make_records, collect_rows, stopping_at

MARCH = ("2022-03-01", "2022-03-31")


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("reports")
    jobs.export_report(
        spark, make_records(spark, TABLES), str(export_dir), file_format="csv"
    )
    return export_dir


def test_only_changed_outputs_are_restated(spark, exports, tmp_path):
    location_history = [
        (2, 15, *row[2:]) if row[:2] == (2, 12) else row
        for row in TABLES["ofndr_loc_hist"]
    ]
    corrections = {
        "ofndr_loc_hist": location_history,
        "body_loc_cd": [*TABLES["body_loc_cd"], (15, "FAIRBANKS CC", "C")],
        "dcpln_case": [*TABLES["dcpln_case"], (3, "2022-03-30")],
    }
    updated_records = make_records(spark, TABLES | corrections, "2022-05-02")
    original_files = read_folder_contents(exports)
    audit_df = jobs.audit_exports(
        spark,
        updated_records,
        str(exports),
        *MARCH,
        restate_to=str(tmp_path),
        file_format="csv",
    )
    assert collect_rows(audit_df.drop("as_of")) == [
        ("Anchorage Jail", 5, 5, 0, 0, 0, "current"),
        ("Fairbanks CC", 0, 1, 0, 1, 1, "missing"),
        ("North-Star Cc", 4, 4, 4, 4, 1, "stale"),
        ("Palmer CC", 1, 0, 1, 0, 1, "obsolete"),
    ]
    expected_df = institutional_report(spark, updated_records, MARCH[1]).filter(
        "ofndr_num IN (2, 3)"
    )
    restated_df = read_report_for_date(spark, str(tmp_path), day(MARCH[1]), "csv")
    assert collect_rows(restated_df.drop("as_of")) == collect_rows(expected_df)
    assert collect_rows(
        StoredTable(spark, str(tmp_path / "audit")).read()
    ) == collect_rows(audit_df)
    assert read_folder_contents(exports) == original_files
    with pytest.raises(ValueError, match="was exported with today"):
        jobs.report_backfill(
            spark, updated_records, str(tmp_path), *MARCH, file_format="csv"
        )


def test_audit_aggregates_once_per_person_across_all_months(
    spark, tmp_path, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    audit_df = jobs.audit_exports(spark, make_records(spark, TABLES), str(tmp_path))
    query_plans = capsys.readouterr().out
    grouping_keys = re.findall(r"ObjectHashAggregate\(keys=\[(.*?)\]", query_plans)
    assert grouping_keys and not any("as_of" in keys for keys in grouping_keys)
    assert "Bucketed: true" not in query_plans
    assert collect_rows(audit_df.filter("as_of = '2022-03-31'"), "rows_now") == [
        (1,),
        (4,),
        (5,),
    ]


def test_partially_written_month_is_reported_as_missing(spark, tmp_path):
    records = make_records(spark, TABLES)
    with stopping_at("write_text", "March-2022", call=2):
        jobs.export_report(spark, records, str(tmp_path))
    audit_df = jobs.audit_exports(spark, records, str(tmp_path), *MARCH)
    assert collect_rows(audit_df, "rows_now", "status") == [
        (1, "missing"),
        (4, "missing"),
        (5, "missing"),
    ]


def test_audit_rejects_mismatched_report_options(spark, exports):
    options = {"fan_out": False, "file_format": "csv"}
    with pytest.raises(ValueError, match="was exported with fan_out"):
        jobs.audit_exports(
            spark, make_records(spark, TABLES), str(exports), *MARCH, **options
        )


def test_restatement_requires_separate_output_folder(spark, exports):
    with pytest.raises(FileExistsError, match="its own folder"):
        jobs.audit_exports(
            spark, make_records(spark, TABLES), str(exports), restate_to=str(exports)
        )
