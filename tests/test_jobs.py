"""Tests for rerunning, interrupting and resuming batch jobs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from musterbook import Labels, Landed, jobs, plans
from musterbook.sources import SCHEMAS, declared_schema, open_records, read_table
from musterbook.storage import RowCountMismatch, StoredTable
from tests.seven_people import TABLES
from tests.support import (
    with_read_counters,
    day,
    run_sql_definition,
    make_df,
    make_records,
    collect_rows,
    stopping_at,
)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def read_stored_rows(spark, path: Path) -> list[tuple]:
    return collect_rows(StoredTable(spark, str(path)).read())


def test_export_rerun_includes_late_arriving_records(spark, tmp_path):
    root = str(tmp_path)
    for tables in ({**TABLES, "dcpln_case": []}, TABLES):
        jobs.export_report(spark, make_records(spark, tables), root, file_format="csv")
    assert collect_rows(jobs.summarize_exports(spark, root, "2022-03-01", "csv")) == [
        (day("2022-03-31"), "Anchorage Jail", 5, 2, 4),
        (day("2022-03-31"), "North-Star Cc", 4, 1, 8),
        (day("2022-03-31"), "Palmer CC", 1, 1, 0),
    ]


def test_export_reads_stay_and_bed_histories_once(spark, tmp_path):
    histories = ("ofndr_loc_hist", "dio_ofndr_bed")
    records, read_counters = with_read_counters(
        spark, make_records(spark, TABLES), *histories
    )
    assert jobs.export_report(spark, records, str(tmp_path)).count() == 10
    assert [read_counters[table].value for table in histories] == [
        len(TABLES[table]) for table in histories
    ]


@pytest.mark.parametrize("extract", ["messy_extract", "empty_extract"])
def test_export_handles_nulls_duplicates_and_empty_tables(
    spark, request, tmp_path, extract
):
    source = request.getfixturevalue(extract)
    exported_df = jobs.export_report(spark, source, str(tmp_path))
    assert collect_rows(exported_df) == run_sql_definition(source, "export_report")


def test_backfill_keeps_complete_months_and_overwrites_partial_month(
    spark, messy_extract, tmp_path
):
    root = str(tmp_path)
    dates = [day("2022-01-31"), day("2022-02-28")]
    with stopping_at("write_text", "February-2022", call=2):
        jobs.export_missing(spark, messy_extract, root, dates, at_most=2)
    complete_files = list_data_files(tmp_path / "January-2022")
    partial_files = list_data_files(tmp_path / "February-2022")
    assert complete_files and partial_files

    result_df = jobs.report_backfill(
        spark, messy_extract, root, first_month="2022-01-15"
    )
    expected = [
        row
        for row in run_sql_definition(messy_extract, "report_backfill")
        if row[0] >= dates[0]
    ]
    assert collect_rows(result_df) == expected
    assert complete_files <= list_data_files(
        tmp_path
    ) and not partial_files & list_data_files(tmp_path)


def test_backfill_rejects_existing_export_with_different_settings(spark, tmp_path):
    records = make_records(spark, TABLES)
    backfill_args = (str(tmp_path), "2022-03-01", "2022-03-31")
    jobs.export_report(spark, records, str(tmp_path))
    written_files = list_data_files(tmp_path)
    assert jobs.report_backfill(spark, records, *backfill_args).count() == 10
    for setting, source, options in [
        ("fan_out", records, {"fan_out": False}),
        ("format", records, {"file_format": "csv"}),
        ("labels", records, {"labels": Labels(facilities={})}),
        ("today", records.current_on("2022-04-16"), {}),
    ]:
        with pytest.raises(ValueError, match=f"was exported with {setting}"):
            jobs.report_backfill(spark, source, *backfill_args, **options)
    assert list_data_files(tmp_path) == written_files


def test_landing_resumes_and_output_is_usable_as_source(spark, messy_extract, tmp_path):
    root = str(tmp_path)
    with stopping_at("publish_text", call=5):
        jobs.land_source_tables(spark, messy_extract, root)
    profile_df = jobs.land_source_tables(spark, messy_extract, root, resume=True)
    assert collect_rows(profile_df) == run_sql_definition(
        messy_extract, "land_source_tables"
    )
    assert {StoredTable(spark, f"{root}/{table}").version for table in SCHEMAS} == {1}
    landed = Landed(root, "2022-04-15")
    assert collect_rows(plans.current_jobs(spark, landed)) == run_sql_definition(
        messy_extract, "current_jobs"
    )


def test_landing_counts_all_source_tables_in_one_query(
    spark, messy_extract, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs.landing, "store_dossiers", lambda *_: None)
    records = open_records(spark, messy_extract)
    sc = spark.sparkContext
    assert all(records[table].columns for table in SCHEMAS)
    sc.setLocalProperty("spark.jobGroup.id", "landing")
    try:
        jobs.land(spark, records, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # A write runs one Spark job and a count runs two. Expect one count per landed table, plus a
    # single count across all sources.
    assert len(sc.statusTracker().getJobIdsForGroup("landing")) <= 3 * len(SCHEMAS) + 2


def test_landing_reconciles_counts_with_nulls_duplicates_and_empty_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs.landing, "store_dossiers", lambda *_: None)
    filings = [(None, None), (1, day("2022-03-01")), (1, day("2022-03-01"))]
    records = make_records(spark, {"dcpln_case": filings})
    with monkeypatch.context() as patch, pytest.raises(
        RowCountMismatch, match="wrote 2 of 3 rows"
    ):
        patch.setattr(jobs.landing, "_laid_out", lambda df, _: df.distinct())
        jobs.land(spark, records, str(tmp_path))
    for _ in range(2):
        jobs.land(spark, records, str(tmp_path), resume=True)
    assert read_stored_rows(spark, tmp_path / "dcpln_case") == filings
    assert read_stored_rows(spark, tmp_path / "ofndr") == []


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    statuses = {
        "1;2022-03-06": "ok",
        '2;"2022/3/7"': "ok",
        "3;3/8/2022": "ok",
        ";": "no_person",
        "x;2022-03-06": "no_person",
        "4;": "no_date",
        "4": "no_date",
        "5;13/3/2022": "bad_date",
        "6;2022-02-29": "bad_date",
        "7;2022-03-06;more": "extra_fields",
    }
    (tmp_path / "filings.txt").write_text("\n".join([*statuses, "1;2022-03-06"]))
    for _ in range(2):
        lines_df = jobs.load_filing_extract(
            spark, str(tmp_path / "filings.txt"), str(tmp_path), ";"
        )
    assert Counter(row.status for row in lines_df.collect()) == Counter(
        [*statuses.values(), "ok"]
    )
    assert read_stored_rows(spark, tmp_path / "filings") == [
        *[(1, day("2022-03-06"))] * 2,
        (2, day("2022-03-07")),
        (3, day("2022-03-08")),
    ]
    quarantined = {
        row[-1]: row[-2]
        for row in read_stored_rows(spark, tmp_path / "filings-quarantine")
    }
    assert quarantined == {
        line: status for line, status in statuses.items() if status != "ok"
    }


def test_repair_accounts_for_every_row_and_is_idempotent(
    spark, messy_extract, tmp_path
):
    history_df = read_table(spark, messy_extract, "ofndr_loc_hist")
    repaired_df = jobs.repair_stay_history(spark, messy_extract, str(tmp_path))
    quarantined = read_stored_rows(spark, tmp_path / "repaired-quarantine")
    originals = collect_rows(
        repaired_df, "ofndr_num", "body_loc_cd", "assgn_dt", "recorded_end_dt"
    )
    assert Counter(originals + [row[:4] for row in quarantined]) == Counter(
        collect_rows(history_df)
    )
    validation_errors = {
        "no_person",
        "no_location",
        "no_start",
        "reversed",
        "zero_length",
    }
    assert {row[4] for row in quarantined} == validation_errors | {"copy", "displaced"}

    repaired_rows = collect_rows(repaired_df, *history_df.columns)
    rerun_df = jobs.repair_stay_history(
        spark, make_records(spark, {"ofndr_loc_hist": repaired_rows})
    )
    assert collect_rows(rerun_df, *history_df.columns) == repaired_rows


def test_repair_publishes_nothing_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs.repair, "repeat_rows", lambda df, _: df.limit(0))
    records = make_records(spark, {"ofndr_loc_hist": [(1, 1, "2022-01-01")] * 2})
    with pytest.raises(RowCountMismatch):
        jobs.repair_stay_history(spark, records, str(tmp_path))
    assert not list(tmp_path.glob("*/log/*"))


def test_merge_late_records_updates_only_affected_people(spark, tmp_path):
    path = str(tmp_path)
    before = collect_rows(
        jobs.store_report(spark, make_records(spark, TABLES), path).read()
    )
    added = {
        "dcpln_case": [(3, "2022-03-30"), (1, "2022-04-02"), (None, "2022-03-30")],
        "ofndr_dob": [(41, "1970-01-01", "D")],
    }
    corrected_stay = (7, 11, "2022-02-01", "2022-03-20")
    tables = TABLES | {name: TABLES[name] + rows for name, rows in added.items()}
    tables["ofndr_loc_hist"] = [*TABLES["ofndr_loc_hist"][:-1], corrected_stay]
    current_records = make_records(spark, tables)
    late_dfs = {
        name: make_df(spark, declared_schema(name), rows)
        for name, rows in {**added, "ofndr_loc_hist": [corrected_stay]}.items()
    }

    with stopping_at("publish_text"):
        jobs.merge_late_records(spark, current_records, path, late_dfs)
    assert read_stored_rows(spark, tmp_path) == before

    assert collect_rows(
        jobs.merge_late_records(spark, current_records, path, late_dfs)
    ) == [
        (3, "updated", 4, 4, 2, 4),
        (4, "inserted", 0, 1, None, 0),
        (7, "removed", 4, 0, 0, None),
    ]
    assert read_stored_rows(spark, tmp_path) == collect_rows(
        plans.institutional_report(spark, current_records)
    )

    assert jobs.merge_late_records(spark, current_records, path, late_dfs).isEmpty()
    assert StoredTable(spark, path).version == 2
    with pytest.raises(ValueError, match="needs a new report"):
        jobs.merge_late_records(
            spark, current_records, path, {"job_title": current_records["job_title"]}
        )


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_upsert_keeps_latest_assignment_regardless_of_batch_order(
    spark, tmp_path, order
):
    def make_assignment(slot_id, updated_at, end_date):
        return (1, slot_id, "2022-01-01", end_date, None, None, None, None, updated_at)

    batches = {
        "a": [
            make_assignment(1, "2022-02-01", None),
            make_assignment(2, None, "2022-03-01"),
            (1, None),
        ],
        "b": [
            make_assignment(1, "2022-01-05", "2022-03-01"),
            make_assignment(2, None, "2022-03-02"),
            (None, 1),
        ],
    }
    for name in order:
        batch_df = make_df(spark, declared_schema("wrk_prog_assign"), batches[name] * 2)
        table = jobs.upsert_work_assignments(batch_df, name, str(tmp_path))
    assert collect_rows(table.read(), "wrk_slot_id", "end_dt") == [
        (1, None),
        (2, day("2022-03-02")),
    ]
    rejected = [
        row[-3:] for row in read_stored_rows(spark, tmp_path / "assignments-quarantine")
    ]
    assert rejected == [("b", 2, "no_ofndr_num"), ("a", 2, "no_wrk_slot_id")]


def test_upsert_keeps_quarantined_rows_from_batches_with_same_name(spark, tmp_path):
    for person_id in (1, 2):
        batch_df = make_df(
            spark, declared_schema("wrk_prog_assign"), [(person_id, None)]
        )
        jobs.upsert_work_assignments(batch_df, "latest", str(tmp_path))
    assert [
        row[0] for row in read_stored_rows(spark, tmp_path / "assignments-quarantine")
    ] == [1, 2]


def test_roster_history_resumes_after_last_complete_month(
    spark, messy_extract, tmp_path
):
    root = str(tmp_path)
    with stopping_at("publish_text", call=3):
        jobs.roster_history_merge(spark, messy_extract, root)
    assert StoredTable(spark, root).progress == "2021-11-30"
    expected = run_sql_definition(messy_extract, "roster_history_merge")
    for _ in range(2):
        assert (
            collect_rows(jobs.roster_history_merge(spark, messy_extract, root))
            == expected
        )
        assert StoredTable(spark, root).version == 6
