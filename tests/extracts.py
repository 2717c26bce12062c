"""Small test extracts. All people and events are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.sources import INTERVAL_TABLES, PACKED_FILES, SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

# Snapshot date of the sample and messy extracts.
EXTRACT_DATE = "2022-04-15"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(9,2)": pa.decimal128(9, 2),
}

# Boundary dates at which a business rule's result changes.
EDGE_CASE_DATES = [
    date(2011, 12, 31),
    date(2020, 2, 29),
    date(2021, 3, 25),
    date(2021, 3, 31),
    date(2021, 4, 1),
    date(2021, 12, 31),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2022, 3, 25),
    date(2022, 3, 31),
    date(2022, 4, 1),
    date(2022, 4, 14),
    date(2022, 4, 15),
    date(2022, 4, 16),
]

CODE_TABLES: Tables = {
    "body_loc_cd": [
        (1, "ANCHORAGE JAIL  ", "C"),
        (1, "ANCHORAGE JAIL  ", "C"),
        (2, "\tCOOK INLET PRETRIAL\N{NO-BREAK SPACE}", "C"),
        (3, "O'DRANE-EAST/ÉLVARN CC, UNIT 2", "C"),
        (3, "PALMER FARM", "C"),
        (4, None, "C"),
        (5, "ANCHORAGE JAIL  ", "C"),
        (5, "FIELD OFFICE", "P"),
        (6, "  ", "C"),
        (7, "HALFWAY HOUSE", "c"),
        (8, "UNTYPED", None),
        (10, "fairbanks cc", "C"),
        (-1, "LOCKUP", "C"),
        (2**40 + 1, "WORK CAMP", "C"),
        (None, "NO CODE", "C"),
    ],
    "ad_seg_typ_cd": [
        ("A", "ADMIN "),
        ("B", " ADMIN"),
        ("P", "PROTECTIVE\t"),
        ("N", None),
    ],
    "clfn_cstdy_lvl_cd": [
        ("MIN", "MINIMUM "),
        ("MED", "MEDIUM"),
        ("MED", "medium"),
        ("MAX", "MAXIMUM"),
        ("UNC", None),
        (None, "NONE"),
    ],
    "wrk_assign_slot": [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 2),
        (2, 2, 1),
        (3, 9, 1),
        (4, 1, None),
    ],
    "pos_loc_cd": [(1, "KITCHEN "), (2, None), (2, " KITCHEN")],
    "job_title": [
        (1, "COOK", Decimal("0.50")),
        (1, "COOK ", Decimal("0.45")),
        (2, None, None),
    ],
}

ROW_COUNTS = {
    "ofndr": 70,
    "ofndr_name": 110,
    "ofndr_dob": 150,
    "ofndr_loc_hist": 400,
    "ofndr_lgl_stat": 220,
    "prsn_rlse": 100,
    "ad_seg": 120,
    "ad_seg_typ": 200,
    "dio_ofndr_bed": 200,
    "dio_bed": 60,
    "parole_eligibility_tracking": 110,
    "parole_eligibility_dates": 200,
    "ofndr_clfn": 200,
    "dcpln_case": 700,
    "wrk_prog_assign": 250,
}

COLUMN_VALUE_CHOICES = {
    "ofndr_num": range(40),
    "name_id": range(80),
    "ad_seg_id": range(70),
    "bed_id": range(50),
    "parole_elig_tracking_id": range(70),
    "body_loc_cd": [*range(1, 10), -1, 2**40 + 1],
    "wrk_slot_id": range(1, 6),
    "race_cd": [*"KAPBHWUSM", "w", " "],
    "sex": ["F", "M", "M", "m", "M "],
    "dob": [
        date(1900, 1, 1),
        date(1942, 3, 31),
        date(2000, 2, 29),
        date(2002, 4, 1),
        date.max,
    ],
    "dob_typ_cd": ["D", "A", "d"],
    "lgl_stat_cd": ["C", "1", "X", "P", "c", "C "],
    "rlse_tm": [None, None, "", "10:00"],
    "ad_seg_typ_cd": ["A", "B", "P", "N", "a"],
    "p_house_sctn_name": ["ASH", " ASH ", "ash", "ELM", "OAK", "  "],
    "cell_id": [*"1234567", "1 ", ""],
    "bed_name": ["L", "U ", ""],
    "parole_elig_date_type_cd": ["D", "D", "M", "d"],
    "parole_elig_date_stat_cd": [None, "O", "X", ""],
    "base_cstdy_lvl_cd": ["MIN", "MED", "MAX", "UNC", "med"],
    "scrn_dcsn_cd": ["A", "W"],
    "exit_typ_cd": ["DS", ""],
    "updt_usr_id": ["clerk1", "Clerk2"],
    "updt_dt": EDGE_CASE_DATES[-3:],
    "max_hr_wk": [0, 20, 168],
    "dtl_cmt": ["", 'said "no",\nthen left', "é✓" * 900],
    "adhoc_pay_rate": [None, Decimal("0.00"), Decimal("1.25")],
}


# Column types and messy rows for source tables that have no declared schema.
UNDECLARED_SCHEMAS = {
    "orders": {
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_orderpriority": "string",
    },
    "customer": {"c_custkey": "bigint", "c_nationkey": "int"},
    "nation": {"n_nationkey": "int", "n_name": "string"},
}
UNDECLARED_ROWS = {
    "orders": [
        (1, "O", "1-URGENT"),
        (1, "O", "1-urgent"),
        (2, "O"),
        (9, "O"),
        (None, None),
    ],
    "customer": [(1, 1), (2, None)],
    "nation": [(1, "PERU"), (None, "NOWHERE")],
}


def generate_messy_tables(seed: int) -> Tables:
    """Generate tables with many records for a small set of people.

    The data includes overlapping intervals, ties, duplicates, nulls, orphaned foreign keys and
    edge-case dates.
    """
    rng = random.Random(seed)

    def generate_date() -> date:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_DATES)
        return date(2022, 4, 20) - timedelta(rng.randrange(rng.choice([60, 900])))

    def generate_row(table: str) -> tuple:
        row = {
            name: (
                rng.choice(COLUMN_VALUE_CHOICES[name])
                if name in COLUMN_VALUE_CHOICES
                else generate_date()
            )
            for name in SCHEMAS[table]
        }
        if table in INTERVAL_TABLES:
            _, start_col, end_col = INTERVAL_TABLES[table]
            end_dates = [
                row[start_col] + timedelta(days)
                for days in (-3, 0, 0, 1, 6, 15, 16, 31, 200)
            ]
            row[end_col] = rng.choice(
                [*end_dates, generate_date(), generate_date(), None, date.max]
            )
        return tuple(None if rng.random() < 0.04 else value for value in row.values())

    tables = {**CODE_TABLES, **UNDECLARED_ROWS}
    for table, count in ROW_COUNTS.items():
        rows = [generate_row(table) for _ in range(count)]
        tables[table] = rows + rng.choices(rows, k=count // 10)
    return tables


def make_arrow_table(schema: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table, parsing ISO date strings and padding short rows with nulls."""
    columns = {}
    for position, (name, dtype) in enumerate(schema.items()):
        values = [row[position] if position < len(row) else None for row in rows]
        if dtype == "date":
            values = [
                date.fromisoformat(v) if isinstance(v, str) else v for v in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def write_extract(output_dir: Path, tables: Tables) -> str:
    """Write an extract in the packed Parquet layout. Omitted tables are written empty."""
    schemas = SCHEMAS | UNDECLARED_SCHEMAS
    arrow_tables = {
        name: make_arrow_table(schema, tables.get(name, []))
        for name, schema in schemas.items()
    }
    for packed_name, table_names in PACKED_FILES.items():
        parts = [(name, arrow_tables.pop(name)) for name in table_names]
        tagged_parts = [
            part.add_column(0, "rec_type", pa.array([name] * len(part), pa.string()))
            for name, part in parts
        ]
        arrow_tables[packed_name] = pa.concat_tables(
            tagged_parts, promote_options="default"
        )
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in arrow_tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
