"""Tests for reports built from stored dossiers bucketed by person."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from musterbook import Landed, institutional_report, jobs
from musterbook.plans import dossiers
from musterbook.plans.report import build_report_for_dates
from musterbook.sources import open_records
from musterbook.storage import Scratch, StoredTable
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    day,
    run_sql_definition,
    collect_rows,
    settings,
    stopping_at,
)

MONTH_ENDS = [day("2022-01-31"), day("2022-02-28")]


@pytest.fixture(scope="module")
def landed(spark, messy_extract, tmp_path_factory) -> Landed:
    return jobs.land(
        spark, messy_extract, str(tmp_path_factory.mktemp("landed")), buckets=3
    )


@pytest.fixture
def copy(landed, tmp_path) -> Landed:
    """Copy the landed files to a path that is not registered in the session catalog."""
    return replace(
        landed, root=str(shutil.copytree(landed.root, tmp_path / "the county's copy"))
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name, as_of",
    [
        ("institutional_report", "2021-10-15"),
        ("institutional_report_no_fan_out", "2022-03-31"),
    ],
)
def test_report_from_landed_tables_shuffles_once(
    spark, messy_extract, copy, capsys, name, as_of
):
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        report_df = institutional_report(
            spark, copy, as_of, fan_out=name == "institutional_report"
        )
        plan = get_query_plan(report_df, capsys)
        assert collect_rows(report_df) == run_sql_definition(messy_extract, name, as_of)
    assert plan.count("Exchange") == 1 and plan.count("Bucketed: true") == 2
    assert f"Or(GreaterThan(end,{as_of}),IsNull(end))" in plan


def test_backfill_months_share_dossiers_without_shuffling(
    spark, messy_extract, landed, capsys
):
    for source in (messy_extract, landed):
        records = open_records(spark, source)
        with Scratch(spark) as scratch:
            shared = dossiers.prepare_shared_dossiers(
                spark, records, scratch, MONTH_ENDS
            )
            with settings(spark, CLUSTER_LIKE_SETTINGS):
                plan = get_query_plan(
                    build_report_for_dates(shared, MONTH_ENDS, records.today), capsys
                )
        assert "Exchange" not in plan and plan.count("FileScan") == 2


def test_report_avoids_unbounded_collect_list_of_beds(spark, messy_extract, capsys):
    plan = get_query_plan(institutional_report(spark, messy_extract), capsys)
    assert plan.count("collect_list(") == plan.count("collect_list(filed") > 0


def test_skewed_person_keys_are_excluded_from_buckets(
    spark, messy_extract, copy, monkeypatch
):
    history_df = dossiers.build_person_history(open_records(spark, copy))
    row_counts = sorted(
        count for _, count in history_df.groupBy("ofndr_num").count().collect()
    )
    monkeypatch.setattr(
        dossiers, "MAX_SPANS_TOGETHER", row_counts[len(row_counts) // 2]
    )
    dossiers.store_dossiers(spark, copy.root, buckets=2)

    stored = dossiers.read_stored_dossiers(spark, copy.root)
    span_dfs = (stored.bucketed_spans, stored.loose_spans)
    bucketed_counts, skewed_counts = (
        collect_rows(df.groupBy("ofndr_num").count(), "count") for df in span_dfs
    )
    assert bucketed_counts[-1] == (dossiers.MAX_SPANS_TOGETHER,) < skewed_counts[0]
    expected = run_sql_definition(messy_extract, "institutional_report")
    assert collect_rows(institutional_report(spark, copy)) == expected
    backfill_df = jobs.report_backfill(spark, messy_extract, first_month=MONTH_ENDS[1])
    expected = run_sql_definition(messy_extract, "report_backfill")
    assert collect_rows(backfill_df) == [
        row for row in expected if row[0] >= MONTH_ENDS[1]
    ]


def test_source_table_change_invalidates_stored_dossiers(spark, copy):
    filings = StoredTable(spark, f"{copy.root}/dcpln_case")
    filings.overwrite(filings.read().limit(0))
    with stopping_at("publish_text", "dossiers"):
        dossiers.store_dossiers(spark, copy.root)
    assert dossiers.read_stored_dossiers(spark, copy.root) is None
    rows_from_tables = institutional_report(spark, copy).collect()
    assert {row.writeups for row in rows_from_tables} == {0}

    dossiers.store_dossiers(spark, copy.root)
    assert len(dossiers.list_outdated_dossier_folders(spark, copy.root)) == 4
    assert set(institutional_report(spark, copy).collect()) == set(rows_from_tables)
