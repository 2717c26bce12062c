"""Tests for sharing, syncing and purging stored records, including reruns after an interruption."""

from __future__ import annotations

import hmac
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from musterbook import Records, cli, jobs, plans
from musterbook.functions import hmac_sha256
from musterbook.sources import INTERVAL_TABLES
from musterbook.storage import StoredTable
from tests.extracts import generate_messy_tables
from tests.seven_people import TABLES
from tests.support import day, make_records, collect_rows, stopping_at

# Dummy secrets, used only in tests.
SECRETS = ["made-up", "é" * 40]

EXPIRED_ROWS = {
    "ofndr": [(90, "W", "M")] * 2,
    "ofndr_loc_hist": [(90, 10, "2012-01-01", "2017-04-14")],
    "ofndr_name": [(90, 900), (90, 901)],
    "ofndr_dob": [(900, "1950-01-01", "D")],
    "dcpln_case": [(90, "2022-01-01")],
}
BORDERLINE_ROWS = {
    "ofndr_loc_hist": [
        (91, 10, "2012-01-01", "2017-04-15"),
        (92, 10, None, "2013-01-01"),
    ],
    "ofndr_name": [(91, 901)],
    "ofndr_dob": [(901, "1950-01-01", "D"), (902, "1950-01-01", "D")],
}


@pytest.mark.parametrize("secret", SECRETS)
def test_hmac_sha256_matches_standard_library(spark, secret):
    expected = hmac.new(secret.encode(), "-12 ü".encode(), "sha256").hexdigest()
    assert (
        spark.range(1).select(hmac_sha256(secret, F.lit("-12 ü"))).first()[0]
        == expected
    )


def test_research_extract_masks_demographics_of_small_groups(spark, tmp_path):
    tables = {
        "body_loc_cd": [(1, "JAIL", "C")],
        "ofndr": [
            (1, "W", "M"),
            (2, "W", "M"),
            (2, "w", None),
            (3, "W", "F"),
            (4, "W", "F"),
        ],
        "ofndr_loc_hist": [(n, 1, "2020-12-30", "2021-01-02") for n in (1, 2, 3)],
    }
    tables["ofndr_loc_hist"].append((1, 1, "2022-01-01"))
    df = jobs.research_extract(
        spark, make_records(spark, tables), SECRETS[0], str(tmp_path), 2
    )
    hashes = {
        n: hmac.new(SECRETS[0].encode(), b"%d" % n, "sha256").hexdigest()
        for n in (1, 2, 3)
    }
    assert set(collect_rows(df)) == {
        (hashes[1], 1, 2020, 3, "M", "W", None, False),
        (hashes[1], 2, 2022, None, "M", "W", None, False),
        (hashes[2], 1, 2020, 3, "M", "W", None, False),
        (hashes[3], 1, 2020, 3, None, None, None, True),
    }


def test_research_extract_rejects_folder_with_existing_extract(spark, tmp_path):
    records = make_records(spark, TABLES)
    jobs.research_extract(spark, records, SECRETS[0], str(tmp_path), min_group=1)
    written_paths = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="its own folder"):
        jobs.research_extract(spark, records, SECRETS[1], str(tmp_path))
    assert set(tmp_path.rglob("*")) == written_paths


def test_purge_of_landed_tables_fails_until_old_files_are_deleted(
    spark, tmp_path, monkeypatch, capsys
):
    def read_person_ids_on_disk():
        tables = map(pq.read_table, tmp_path.rglob("part-*"))
        return {row.get("ofndr_num") for table in tables for row in table.to_pylist()}

    before = make_records(
        spark, {n: rows + EXPIRED_ROWS.get(n, []) for n, rows in TABLES.items()}
    )
    landed = jobs.land(spark, before, str(tmp_path))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="3"):
        cli.main(["purge", str(tmp_path), "--cutoff", "2017-04-15"])
    message, *folders = capsys.readouterr().err.splitlines()
    assert "incomplete" in message and 90 in read_person_ids_on_disk()

    for folder in folders:
        shutil.rmtree(folder)
    assert 90 not in read_person_ids_on_disk()
    assert (
        jobs.purge_landed(spark, str(tmp_path), "2017-04-15")
        .filter("rows_removed > 0")
        .isEmpty()
    )
    assert plans.institutional_report(spark, landed).count() == 10


def test_stale_records_are_closed_on_discharge_but_not_on_transfer(spark, tmp_path):
    stays = [
        ("2020-01-01", "2020-02-01"),
        ("2020-02-01", "2020-03-01"),
        ("2021-01-01", None),
    ]
    stale = [(1, 5, "2020-01-01", None)] * 2 + [(1, None, "2020-02-29", "2021-01-01")]
    valid = [
        (1, 6, "2020-01-05", "2020-03-01"),
        (1, 7, "2020-03-01", None),
        (1, 8, None, None),
    ]
    valid += [(1, 9, "2021-01-01", None), (None, 5, "2020-01-01", None)]
    tables = {
        "body_loc_cd": [(code, "JAIL", "C") for code in range(3)],
        "ofndr_loc_hist": [(1, code, *dates) for code, dates in enumerate(stays)],
        "dio_ofndr_bed": stale + valid,
    }
    discharge = day("2020-03-01")
    assert collect_rows(
        jobs.close_stale_records(spark, make_records(spark, tables), str(tmp_path))
    ) == [
        (
            "dio_ofndr_bed",
            1,
            None,
            day("2020-02-29"),
            day("2021-01-01"),
            discharge,
            False,
        ),
        *[("dio_ofndr_bed", 1, 5, day("2020-01-01"), None, discharge, True)] * 2,
    ]
    tables["dio_ofndr_bed"] = [(*row[:3], "2020-03-01") for row in stale] + valid
    corrected = make_records(spark, tables)
    stored_table = StoredTable(spark, f"{tmp_path}/dio_ofndr_bed")
    assert collect_rows(stored_table.read()) == collect_rows(corrected["dio_ofndr_bed"])
    assert jobs.close_stale_records(spark, corrected).isEmpty()


def test_interrupted_purge_resumes_and_removes_expired_rows_from_disk(spark, tmp_path):
    retained = {
        name: rows + BORDERLINE_ROWS.get(name, []) for name, rows in TABLES.items()
    }
    before = make_records(
        spark, {n: rows + EXPIRED_ROWS.get(n, []) for n, rows in retained.items()}
    )
    tables = jobs.store_personal_tables(spark, before, str(tmp_path))
    with stopping_at("publish_text", "/dcpln_case/"):
        jobs.purge_expired(tables, "2017-04-15")
    resumed_df = jobs.purge_expired(tables, "2017-04-15").filter("rows_removed > 0")
    assert collect_rows(resumed_df, "source_table") == [
        ("dcpln_case",),
        ("ofndr_loc_hist",),
    ]

    for name, table in tables.items():
        expected = collect_rows(make_records(spark, retained)[name])
        assert collect_rows(table.read()) == expected
        disk_row_count = sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / name).rglob("part-*")
        )
        assert disk_row_count == len(expected)
    assert jobs.purge_expired(tables, "2017-04-15").filter("rows_removed > 0").isEmpty()
    after = Records(
        lambda n: tables[n].read() if n in tables else before[n], before.today
    )
    assert collect_rows(plans.roster(spark, after)) == collect_rows(
        plans.roster(spark, before)
    )


def test_applying_change_log_syncs_old_extract_to_new(spark, tmp_path):
    tables = generate_messy_tables(seed=1)
    other = generate_messy_tables(seed=2)
    edited = {
        name: [*rows[20:], *rows[30:35], *other[name][:20]]
        for name, rows in tables.items()
    }
    old = make_records(spark, tables)
    new = make_records(spark, edited)
    jobs.store_histories(spark, old, f"{tmp_path}/tables")
    changes_df = jobs.log_changes(spark, old, new, f"{tmp_path}/changes")
    assert set(collect_rows(changes_df, "change")) == {
        ("inserted",),
        ("updated",),
        ("deleted",),
    }
    with stopping_at("publish_text", call=3):
        jobs.apply_changes(spark, f"{tmp_path}/changes", f"{tmp_path}/tables")
    jobs.apply_changes(spark, f"{tmp_path}/changes", f"{tmp_path}/tables")
    for name in INTERVAL_TABLES:
        assert collect_rows(
            StoredTable(spark, f"{tmp_path}/tables/{name}").read()
        ) == collect_rows(new[name])
