"""Synthetic source data for seven people whose expected 2022-03-31 report is computed by hand.

Person 1 has every attribute, plus a birthday, new status and new classification on the report date.
Person 2 is transferred on the report date, and has null codes and a job in an unknown slot.
Person 3 has two beds, one of them with a null cell.
Person 4 has no birth record, 5 is at a field office, and 6 has a stay ending on the report date.
Person 7 has two tied segregation types and a release date in the past.
"""

from __future__ import annotations

from decimal import Decimal

TABLES = {
    "ofndr": [
        (1, "K", "M"),
        (2, None, None),
        (3, "W", "F"),
        (4, "B", "M"),
        (5, "H", "M"),
        (6, "W", "M"),
        (7, "P", "M"),
    ],
    "ofndr_loc_hist": [
        (1, 10, "2021-06-01"),
        (2, 10, "2021-01-01", "2022-03-31"),
        (2, 12, "2022-03-31"),
        (3, 13, "2022-01-01", "2022-04-10"),
        (4, 10, "2022-01-01"),
        (5, 14, "2022-01-01"),
        (6, 10, "2022-01-01", "2022-03-31"),
        (7, 11, "2022-02-01"),
    ],
    "body_loc_cd": [
        (10, "ANCHORAGE JAIL", "C"),
        (11, "COOK INLET PRETRIAL", "C"),
        (12, "PALMER MINIMUM", "C"),
        (13, "NORTH-STAR CC", "C"),
        (14, "FIELD OFFICE", "P"),
    ],
    "ofndr_lgl_stat": [
        (1, "P", "2021-06-01", "2022-03-31"),
        (1, "C", "2022-03-31"),
        (3, "X", "2022-01-01"),
        (7, "1", "2022-02-01"),
    ],
    "ofndr_name": [
        (1, 11),
        (1, 12),
        (2, 21),
        (2, 22),
        (3, 31),
        (4, 41),
        (5, 51),
        (6, 61),
        (7, 71),
    ],
    "ofndr_dob": [
        (11, "1979-01-01", "A"),
        (12, "1980-03-31", "D"),
        (21, "2000-04-01", "A"),
        (22, "1999-01-01", None),
        (31, "1942-03-31", "D"),
        (51, "1990-01-01", "D"),
        (61, "1990-01-01", "D"),
        (71, "2003-01-15", "D"),
    ],
    "prsn_rlse": [
        (1, "2023-01-01"),
        (1, "2024-06-30"),
        (1, "2025-01-01", "10:00"),
        (7, "2020-01-01"),
    ],
    "ad_seg": [
        (100, 1, "2022-03-01"),
        (200, 2, "2022-01-01", "2022-03-31"),
        (700, 7, "2022-03-01"),
    ],
    "ad_seg_typ": [
        (100, "P", "2022-03-01"),
        (100, "A", "2022-04-05"),
        (200, "P", "2022-01-01"),
        (700, "P", "2022-03-01"),
        (700, "A", "2022-03-01"),
        (700, "A", "2022-03-01"),
    ],
    "ad_seg_typ_cd": [("A", "ADMIN"), ("P", "PROTECTIVE")],
    "dio_ofndr_bed": [(1, 1, "2021-06-01"), (3, 2, "2022-01-01"), (3, 3, "2022-02-01")],
    "dio_bed": [(1, "A", "101", "L"), (2, "B", "7", "U"), (3, "B", None, "L")],
    "parole_eligibility_tracking": [(1, 1), (2, 1), (3, 1)],
    "parole_eligibility_dates": [
        (1, "2025-09-01", "D", None),
        (2, "2023-02-01", "D", "O"),
        (2, "2023-08-01", "M", "X"),
        (3, "2026-01-01", "D", "X"),
    ],
    "ofndr_clfn": [
        (1, "MED", "2021-06-01", "2022-03-31", "2023-05-01"),
        (1, "MIN", "2022-03-31", None, "2022-12-01"),
        (7, "MED", "2022-02-01", None, "2022-03-31"),
    ],
    "clfn_cstdy_lvl_cd": [("MED", "MEDIUM"), ("MIN", "MINIMUM")],
    "dcpln_case": [
        (1, "2021-05-31"),
        (1, "2021-06-01"),
        (1, "2022-02-28"),
        (1, "2022-03-01"),
        (1, "2022-03-31"),
        (1, "2022-04-01"),
        (2, "2022-03-15"),
        (3, "2022-03-10"),
    ],
    "wrk_prog_assign": [
        (1, 1, "2021-07-01"),
        (1, 2, "2022-01-01"),
        (2, 99, "2022-01-01"),
        (7, 1, "2022-02-01", "2022-03-31"),
    ],
    "wrk_assign_slot": [(1, 1, 1), (2, 1, 2)],
    "pos_loc_cd": [(1, "KITCHEN")],
    "job_title": [(1, "COOK", Decimal("0.50")), (2, "BAKER", Decimal("0.65"))],
}
