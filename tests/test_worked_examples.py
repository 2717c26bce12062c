"""Tests for analyses against hand-calculated results, covering boundaries, ties and nulls.

All tests use 2022-04-15 as the current date and 2022-03-31 as the report date.
"""

from __future__ import annotations

import pytest

from musterbook import plans
from tests.support import day, make_records, collect_rows

PERSON_IDS = range(1, 6)
BASE_TABLES = {
    "body_loc_cd": [(1, "JAIL", "C"), (2, None, "C"), (9, "OFFICE", "P")],
    "ofndr": [(n, "W", "M") for n in PERSON_IDS],
    "ofndr_name": [(n, n) for n in PERSON_IDS],
    "ofndr_dob": [(n, "1980-01-01", "D") for n in PERSON_IDS],
    "ofndr_loc_hist": [(n, 1, "2022-01-01") for n in PERSON_IDS],
}


def march_date(day_of_month: int):
    return day(f"2022-03-{day_of_month:02}")


@pytest.fixture
def run(spark):
    return lambda plan, *args, **tables: plan(
        spark, make_records(spark, BASE_TABLES | tables), *args
    )


def test_report_row_inflation(run):
    result_df = run(
        plans.report_row_inflation,
        dio_bed=[(1, "A", "1", "x")],
        # Duplicate bed rows count twice; statuses are deduplicated and ended statuses are excluded.
        dio_ofndr_bed=[(1, 1, march_date(1))] * 2 + [(8, 1, march_date(1))] * 2,
        ofndr_lgl_stat=[
            *[(1, "C", march_date(1)), (1, None, march_date(31))],
            *[
                (2, "C", march_date(1)),
                (2, "C", march_date(2)),
                (2, "P", march_date(1), march_date(31)),
            ],
        ],
    )
    assert collect_rows(
        result_df, "ofndr_num", "legal_statuses", "beds", "combinations"
    ) == [(1, 2, 2, 4)]


def test_parole_dates_by_type(run):
    result_df = run(
        plans.parole_dates_by_type,
        parole_eligibility_tracking=[
            (10, 1),
            (11, 1),
            (11, 1),
            (12, 1),
            (20, 2),
            (10, None),
        ],
        parole_eligibility_dates=[
            (10, march_date(1), "D", "O"),
            *[
                (11, march_date(2), "D", None),
                (11, march_date(3), "D", None),
                (11, march_date(9), None, "W"),
            ],
            *[(12, march_date(4), "D", "X"), (20, march_date(5), "M", "O")],
        ],
    )
    assert collect_rows(result_df) == [
        (1, 11, None, "W", march_date(9), False),
        (1, 11, "D", None, march_date(3), True),
    ]


def test_overdue_classifications(run):
    classifications = [
        (1, "A", "2021-03-31"),
        (2, "A", "2021-03-30"),
        *[(3, "A", "2020-01-01"), (3, "A", march_date(31))],
        *[(4, "A", march_date(1), march_date(31)), (5, "A", None)],
    ]
    assert collect_rows(
        run(plans.overdue_classifications, ofndr_clfn=classifications)
    ) == [
        (2, day("2021-03-30"), 366, "outdated"),
        (4, None, None, "missing"),
        (5, None, None, "missing"),
    ]


def test_writeups_hidden_by_transfer(run):
    result_df = run(
        plans.writeups_hidden_by_transfer,
        ofndr_loc_hist=[
            (1, 1, march_date(10)),
            (2, 1, march_date(1)),
            (3, 1, march_date(1), march_date(20)),
        ],
        dcpln_case=[
            *[
                (1, "2022-02-28"),
                (1, march_date(9)),
                (1, march_date(9)),
                (1, march_date(10)),
                (1, "2022-04-01"),
            ],
            *[(2, march_date(1)), (3, march_date(5)), (None, march_date(5)), (1, None)],
        ],
    )
    assert collect_rows(result_df, "ofndr_num", "filed", "reported", "hidden") == [
        (1, 3, 1, 2)
    ]


def test_segregation_days_by_type(run):
    result_df = run(
        plans.segregation_days_by_type,
        ad_seg_typ_cd=[
            ("A", " Admin "),
            ("B", "Admin"),
            ("P", "Punitive"),
            ("N", None),
        ],
        ad_seg=[
            (1, 1, "2021-12-29", "2022-01-04"),
            (2, 2, "2022-04-13"),
            (3, None, march_date(1)),
        ],
        ad_seg_typ=[
            *[(1, "A", "2021-12-31"), (1, "B", "2021-12-31"), (1, "N", "2022-01-01")],
            *[
                (1, "A", "2022-01-03"),
                (1, "P", "2022-01-03"),
                (2, "P", march_date(1)),
                (2, "A", None),
            ],
        ],
    )
    assert collect_rows(result_df) == [
        (2021, None, 2, 1),
        (2021, "Admin", 1, 1),
        (2022, "Admin", 3, 1),
        (2022, "Punitive", 3, 2),
    ]


def test_double_booked_beds(run):
    assignments = [
        *[
            (1, 1, march_date(1), march_date(5)),
            (1, 1, march_date(2), march_date(5)),
            (2, 1, march_date(5), march_date(9)),
        ],
        *[
            (1, 2, march_date(1), march_date(9)),
            (2, 2, march_date(2), march_date(4)),
            (3, 2, march_date(4), march_date(7)),
        ],
        *[(4, 2, march_date(6), march_date(7)), (None, 2, march_date(1))],
        *[(1, 3, march_date(1)), (2, 3, march_date(31), "2199-12-31"), (3, 3, None)],
    ]
    assert collect_rows(run(plans.double_booked_beds, dio_ofndr_bed=assignments)) == [
        (2, march_date(2), march_date(7), 3),
        (3, march_date(31), day("2022-04-15"), 2),
    ]


def test_return_to_custody_rates(run):
    stays = [
        *[(1, 1, "2020-12-01", "2021-01-01"), (1, 1, "2022-01-01")],
        *[(2, 1, "2020-12-01", "2021-01-01"), (2, 1, "2022-01-02")],
        (3, 1, "2021-04-01", "2021-04-14"),
        *[(4, 1, "2021-04-01", "2021-04-15"), (4, 1, "2021-05-01")],
    ]
    assert collect_rows(run(plans.return_to_custody_rates, ofndr_loc_hist=stays)) == [
        (2021, 365, 3, 1, pytest.approx(1 / 3))
    ]


def test_time_to_discharge_curve(run):
    stays = [
        *[(1, 1, march_date(1), march_date(2)), (1, 2, march_date(2), march_date(3))],
        (2, 1, "2022-04-13"),
        (3, 1, march_date(1), march_date(6)),
        *[(4, 1, march_date(1), march_date(10)), (4, 9, march_date(10))],
    ]
    assert collect_rows(run(plans.time_to_discharge_curve, ofndr_loc_hist=stays)) == [
        (2022, 2, 4, 1, pytest.approx(3 / 4)),
        (2022, 5, 2, 1, pytest.approx(3 / 8)),
        (2022, 9, 1, 1, 0),
    ]


def test_filings_in_context(run):
    result_df = run(
        plans.filings_in_context,
        ofndr_loc_hist=[
            (1, 1, "2005-01-01"),
            *((1, code, march_date(5), march_date(8)) for code in (9, 7)),
        ],
        ofndr_clfn=[
            (1, "a", march_date(1)),
            (1, "B", march_date(1)),
            (1, None, march_date(1), march_date(6)),
        ],
        dcpln_case=[
            (1, march_date(5)),
            *[(1, march_date(8))] * 2,
            (1, "2022-04-15"),
            (None, march_date(5)),
        ],
    )
    assert collect_rows(result_df) == [
        (None, march_date(5), None, None, None),
        (1, march_date(5), 7, march_date(5), None),
        *[(1, march_date(8), 1, day("2005-01-01"), "B")] * 2,
        (1, day("2022-04-15"), None, None, None),
    ]


def test_interval_audit(run):
    stays = [
        *[
            (1, 1, march_date(1), march_date(5)),
            (1, 1, march_date(5), march_date(9)),
            (1, 1, march_date(3), march_date(3)),
        ],
        *[(2, 1, march_date(1))] * 2,
        *[(None, 1, march_date(1), march_date(2))] * 2,
        *[(3, 1, None, march_date(1)), (3, 1, march_date(9), march_date(1))],
    ]
    audit_df = run(plans.interval_audit, ofndr_loc_hist=stays)
    counts_by_table = {
        table_name: counts for table_name, *counts in collect_rows(audit_df)
    }
    assert counts_by_table.pop("ofndr_loc_hist") == [9, 2, 1, 2, 1, 1, 2, 2]
    assert list(counts_by_table.values()) == [[0] * 8] * 5


def test_month_end_population(run):
    result_df = run(
        plans.month_end_population,
        ofndr_loc_hist=[
            (1, 1, "2021-12-31", "2022-02-28"),
            (2, 2, march_date(31)),
            (8, 1, march_date(1)),
        ],
        ofndr_lgl_stat=[
            (1, "C", "2022-01-31"),
            (2, "C", march_date(1)),
            (2, "X", march_date(1)),
        ],
    )
    assert collect_rows(result_df) == [
        (day("2021-12-31"), "Jail", "Unsentenced", 1),
        (day("2022-01-31"), "Jail", "Sentenced", 1),
        (march_date(31), None, "Federal Inmate", 1),
        (march_date(31), None, "Sentenced", 1),
    ]


def test_cellmate_pairs(run):
    result_df = run(
        plans.cellmate_pairs,
        dio_bed=[(1, "A", "1"), (2, " A ", "1"), (3, "a", "1"), (4, "A", " ")],
        dio_ofndr_bed=[
            *[
                (2, 1, march_date(1), march_date(5)),
                (1, 2, march_date(3), march_date(9)),
                (3, 1, march_date(9), march_date(20)),
            ],
            *[
                (1, 3, march_date(4), march_date(7)),
                (2, 3, march_date(4), march_date(7)),
            ],
            *[(4, 4, march_date(1)), (5, 4, march_date(1))],
        ],
    )
    assert collect_rows(result_df) == [(1, 2, 4, march_date(3), march_date(6))]


def test_current_month_discharges_exclude_ongoing_spells(run):
    stays = [
        (1, 1, march_date(1)),
        (2, 1, march_date(1), "2022-04-14"),
        (3, 1, "2022-04-02", "2022-05-01"),
    ]
    result_df = run(
        plans.admissions_and_discharges,
        "2022-04-01",
        "2022-04-30",
        ofndr_loc_hist=stays,
    )
    assert collect_rows(
        result_df, "opening", "admissions", "discharges", "closing"
    ) == [(2, 1, 1, 2)]
    with pytest.raises(ValueError, match="hasn't begun"):
        run(plans.admissions_and_discharges, "2022-04-01", "2022-05-31")


def test_release_reconciliation(run):
    result_df = run(
        plans.release_reconciliation,
        ofndr_loc_hist=[
            (1, 1, march_date(1), march_date(9)),
            (1, 9, march_date(9)),
            (2, 1, march_date(1), march_date(3)),
        ],
        prsn_rlse=[
            *[
                (1, march_date(1), "08:00"),
                (1, march_date(9), ""),
                (1, march_date(10), "08:00"),
            ],
            *[(2, march_date(3), None), (2, "2022-04-15", "08:00")],
        ],
    )
    assert collect_rows(result_df) == [
        (1, march_date(1), "still_held", 8, 1),
        (1, march_date(9), "matched", None, 9),
        (1, march_date(10), "not_held", None, None),
        (2, march_date(3), "no_release_record", None, None),
    ]


def test_work_program_matched_cohort(run):
    stay_days_by_person = {1: 10, 2: 12, 3: 8, 4: 20, 5: 25}
    result_df = run(
        plans.work_program_matched_cohort,
        ofndr_loc_hist=[
            *(
                (n, 1, "2020-01-01", f"2020-01-{days + 1:02}")
                for n, days in stay_days_by_person.items()
            ),
            (2, 1, "2021-01-12"),
        ],
        wrk_prog_assign=[
            (1, 1, "2020-01-01"),
            (2, 1, "2020-01-13"),
            (4, None, "2020-01-20"),
        ],
    )
    start_date = day("2020-01-01")
    assert collect_rows(result_df) == [
        (1, start_date, 10, False, 2, start_date, 12, True),
        (4, start_date, 20, False, None, None, None, None),
    ]
