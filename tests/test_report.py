"""Tests for the institutional report against manually computed results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterbook import CodeMap, Labels, institutional_report, plans
from musterbook.plans.codes import SEX
from musterbook.plans.report import REPORT_SCHEMA
from musterbook.sources import open_records
from musterbook.storage import read_month_folder, shared_folder
from tests.seven_people import TABLES
from tests.support import day, run_sql_definition, make_records, collect_rows

PERSON_1_ROW = "1,42,Sentenced,Alaska Native,Male,1980-03-31,2021-06-01,Anchorage Jail"
PERSON_2_ROW = "2,21,Unsentenced,Unknown,Transgender,2000-04-01,2022-03-31,Palmer CC"
PERSON_3_ROW = "3,80,Federal Inmate,White,Female,1942-03-31,2022-01-01,North-Star Cc"
PERSON_7_ROW = (
    "7,19,Non-Criminal,Asian Pacific Islander,Male,2003-01-15,2022-02-01,Anchorage Jail"
)

ROSTER_TABLES = ["ofndr", "ofndr_name", "ofndr_dob", "ofndr_loc_hist", "body_loc_cd"]


def lines(report_df) -> list[str]:
    return [
        ",".join("~" if v is None else str(v) for v in row)
        for row in collect_rows(report_df)
    ]


def test_default_fan_out_squares_row_counts_and_inflates_totals(spark):
    report_df = institutional_report(spark, make_records(spark, TABLES))
    assert report_df.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert lines(report_df) == [
        f"{PERSON_1_ROW},2024-06-30,ADMIN,A 101 L,2023-08-01,2023-05-01,MINIMUM,4,2,Yes",
        f"{PERSON_2_ROW},~,,~,~,~,~,0,0,No",
        *[f"{PERSON_3_ROW},~,,B 7 U,~,~,~,2,2,No"] * 2,
        *[f"{PERSON_3_ROW},~,,B NA L,~,~,~,2,2,No"] * 2,
        *[f"{PERSON_7_ROW},2020-01-01,ADMIN,~,~,~,MEDIUM,0,0,No"] * 2,
        *[f"{PERSON_7_ROW},2020-01-01,PROTECTIVE,~,~,~,MEDIUM,0,0,No"] * 2,
    ]


def test_report_with_custom_labels_and_no_fan_out(spark):
    labels = Labels(
        facilities={"North": ["NORTH-STAR CC"]}, sex=CodeMap(SEX.rules, "Not recorded")
    )
    report_df = institutional_report(
        spark, make_records(spark, TABLES), fan_out=False, labels=labels
    )
    assert collect_rows(report_df, "ofndr_num", "sex", "body_loc_desc", "writeups") == [
        (1, "Male", "Anchorage Jail", 4),
        (2, "Not recorded", "Palmer Minimum", 0),
        *[(3, "Female", "North", 1)] * 2,
        *[(7, "Male", "Cook Inlet Pretrial", 0)] * 2,
    ]


def test_open_ended_records_are_inactive_when_report_date_is_today(spark):
    report_df = institutional_report(
        spark, make_records(spark, TABLES), "2022/3/31", "2022-03-31"
    )
    unsentenced_row = PERSON_3_ROW.replace("Federal Inmate", "Unsentenced")
    assert lines(report_df) == [f"{unsentenced_row},~,,~,~,~,~,1,1,No"]


def test_missing_attributes_do_not_drop_rows(spark):
    records = make_records(spark, {name: TABLES[name] for name in ROSTER_TABLES})
    rows = collect_rows(institutional_report(spark, records))
    assert [row[0] for row in rows] == [1, 2, 3, 7]
    assert {row[8:] for row in rows} == {(None, "", None, None, None, None, 0, 0, "No")}


def test_mid_month_report_matches_sql_definition(spark, messy_extract):
    expected = run_sql_definition(messy_extract, "institutional_report", "2021-10-15")
    assert (
        collect_rows(institutional_report(spark, messy_extract, "2021-10-15"))
        == expected
    )


@pytest.mark.parametrize(
    "plan", [plans.birth_dates, plans.current_jobs, plans.segregation_status]
)
def test_tie_breaking_is_independent_of_input_order(spark, messy_extract, plan):
    shuffled_records = open_records(spark, messy_extract).transform(
        lambda _, df: df.orderBy(F.xxhash64(*df.columns)).repartition(3)
    )
    assert collect_rows(plan(spark, shuffled_records)) == run_sql_definition(
        messy_extract, plan.__name__
    )


def test_invalid_date_is_rejected_before_reading_source(spark):
    with pytest.raises(ValueError, match="not a calendar date"):
        institutional_report(spark, "/no/such/folder", "2022-02-30")


def test_files_are_written_only_when_export_is_requested(spark, tmp_path):
    records = make_records(spark, TABLES)
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.rglob("*"))
    expected = collect_rows(institutional_report(spark, records))
    assert set(shared_dir.rglob("*")) == paths_before

    assert (
        collect_rows(institutional_report(spark, records, export_to=str(tmp_path)))
        == expected
    )
    exported_df = read_month_folder(
        spark, str(tmp_path), day("2022-03-31"), REPORT_SCHEMA
    )
    assert collect_rows(exported_df.drop("as_of")) == expected
    assert len(list(tmp_path.glob("March-2022/as_of=2022-03-31/output=*"))) == 3
