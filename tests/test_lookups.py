"""Tests for point-in-time report lookups by person and as-of date."""

from __future__ import annotations

import pytest

from musterbook import Landed, jobs, plans
from musterbook.plans import dossiers
from musterbook.plans.lookups import report_for_people
from tests.seven_people import TABLES
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    day,
    run_sql_definition,
    make_df,
    sort_rows,
    make_records,
    collect_rows,
    settings,
)

REQUEST_SCHEMA = "ofndr_num bigint, as_of date, kind string"


@pytest.fixture(scope="module")
def asked(messy_extract) -> tuple[list[tuple], list[tuple]]:
    """Return requests for most people on two of three dates, and the expected report rows."""
    requests = [(None, "2022-03-31", "extra"), (1, None, "extra")]
    expected = []
    for date_index, as_of in enumerate(["2021-10-15", "2022-03-31", "2022-04-14"]):
        for row in run_sql_definition(messy_extract, "institutional_report", as_of):
            if row[0] % 3 != date_index:
                requests.append((row[0], as_of, "extra"))
                expected.append((day(as_of), *row))
    return list(set(requests)) * 2, sort_rows(expected)


def test_lookup_matches_report_for_each_requested_date(spark, messy_extract, asked):
    requests, expected = asked
    result_df = report_for_people(
        spark, messy_extract, make_df(spark, REQUEST_SCHEMA, requests), fan_out=True
    )
    assert expected and collect_rows(result_df) == expected


def test_lookup_avoids_shuffling_landed_dossiers_unless_keys_are_skewed(
    spark, messy_extract, asked, tmp_path, monkeypatch, capsys
):
    requests_df = make_df(spark, REQUEST_SCHEMA, asked[0])
    expected = asked[1]

    def verify_lookup_and_get_plan(landed: Landed) -> str:
        with settings(spark, CLUSTER_LIKE_SETTINGS):
            result_df = report_for_people(spark, landed, requests_df, fan_out=True)
            result_df.explain()
            assert collect_rows(result_df) == expected
        return capsys.readouterr().out

    landed = jobs.land(spark, messy_extract, str(tmp_path), buckets=4)
    assert verify_lookup_and_get_plan(landed).count("Exchange") == 2

    monkeypatch.setattr(dossiers, "MAX_SPANS_TOGETHER", 20)
    dossiers.store_dossiers(spark, landed.root, buckets=5)
    assert "Union" in verify_lookup_and_get_plan(landed)


def test_extract_lookup_shuffles_spans_once(spark, messy_extract, asked, capsys):
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        result_df = report_for_people(
            spark, messy_extract, make_df(spark, REQUEST_SCHEMA, asked[0]), fan_out=True
        )
        result_df.explain()
        assert collect_rows(result_df) == asked[1]
    plan = capsys.readouterr().out
    assert plan.count("dio_ofndr_bed.parquet") == 1
    assert "_block" not in plan and "_salt" not in plan


def test_extract_lookup_returns_same_rows_for_skewed_keys(
    spark, messy_extract, asked, monkeypatch, capsys
):
    monkeypatch.setattr(dossiers, "MAX_SPANS_TOGETHER", 20)
    result_df = report_for_people(
        spark, messy_extract, make_df(spark, REQUEST_SCHEMA, asked[0]), fan_out=True
    )
    result_df.explain()
    assert "_block" in capsys.readouterr().out
    assert collect_rows(result_df) == asked[1]


def test_lookup_on_transfer_date_returns_new_facility(spark):
    dates = ["2020-12-31", "2022-03-30", "2022-03-31", "2022-04-15"]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [(person_id, as_of) for person_id in (2, 4, 99) for as_of in dates],
    )
    result_df = report_for_people(spark, make_records(spark, TABLES), requests_df)
    assert collect_rows(
        result_df, "ofndr_num", "as_of", "body_loc_desc", "writeups"
    ) == [
        (2, day("2022-03-30"), "Anchorage Jail", 1),
        (2, day("2022-03-31"), "Palmer CC", 0),
    ]


def test_discharge_report_includes_only_completed_custody_spells(spark):
    result_df = plans.discharge_report(spark, make_records(spark, TABLES))
    assert collect_rows(
        result_df, "ofndr_num", "as_of", "bed_assign", "writeups", "writeups_month"
    ) == [
        (3, day("2022-04-09"), "B 7 U", 1, 0),
        (3, day("2022-04-09"), "B NA L", 1, 0),
        (6, day("2022-03-30"), None, 0, 0),
    ]


@pytest.mark.parametrize(
    "schema", ["ofndr_num bigint", "ofndr_num bigint, as_of string"]
)
def test_requests_require_as_of_column_of_date_type(spark, schema):
    with pytest.raises(ValueError, match="as_of of type date"):
        report_for_people(
            spark, make_records(spark, TABLES), make_df(spark, schema, [])
        )
