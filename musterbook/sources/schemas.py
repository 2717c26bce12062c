"""Schemas and schema validation for the 21 source tables of the custody records database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

PERSON = "ofndr_num"

# The database declares no constraints: any value may be null and any row may be duplicated.
SCHEMAS: dict[str, dict[str, str]] = {
    "ofndr": {"ofndr_num": "bigint", "race_cd": "string", "sex": "string"},
    "ofndr_name": {"ofndr_num": "bigint", "name_id": "bigint"},
    "ofndr_dob": {"name_id": "bigint", "dob": "date", "dob_typ_cd": "string"},
    "ofndr_loc_hist": {
        "ofndr_num": "bigint",
        "body_loc_cd": "bigint",
        "assgn_dt": "date",
        "end_dt": "date",
    },
    "ofndr_lgl_stat": {
        "ofndr_num": "bigint",
        "lgl_stat_cd": "string",
        "stat_beg_dt": "date",
        "stat_end_dt": "date",
    },
    "prsn_rlse": {"ofndr_num": "bigint", "rlse_dt": "date", "rlse_tm": "string"},
    "ad_seg": {
        "ad_seg_id": "bigint",
        "ofndr_num": "bigint",
        "begin_dt": "date",
        "end_dt": "date",
    },
    "ad_seg_typ": {
        "ad_seg_id": "bigint",
        "ad_seg_typ_cd": "string",
        "begin_dt": "date",
    },
    "dio_ofndr_bed": {
        "ofndr_num": "bigint",
        "bed_id": "bigint",
        "strt_dt": "date",
        "end_dt": "date",
    },
    "dio_bed": {
        "bed_id": "bigint",
        "p_house_sctn_name": "string",
        "cell_id": "string",
        "bed_name": "string",
    },
    "parole_eligibility_tracking": {
        "parole_elig_tracking_id": "bigint",
        "ofndr_num": "bigint",
    },
    "parole_eligibility_dates": {
        "parole_elig_tracking_id": "bigint",
        "parole_elig_date": "date",
        "parole_elig_date_type_cd": "string",
        "parole_elig_date_stat_cd": "string",
    },
    "ofndr_clfn": {
        "ofndr_num": "bigint",
        "base_cstdy_lvl_cd": "string",
        "effective_date": "date",
        "end_dt": "date",
        "furlgh_elgb_dt": "date",
    },
    "dcpln_case": {"ofndr_num": "bigint", "filing_dt": "date"},
    "wrk_prog_assign": {
        "ofndr_num": "bigint",
        "wrk_slot_id": "bigint",
        "wrk_prog_strt_dt": "date",
        "end_dt": "date",
        "scrn_dt": "date",
        "scrn_dcsn_cd": "string",
        "exit_typ_cd": "string",
        "updt_usr_id": "string",
        "updt_dt": "date",
        "max_hr_wk": "int",
        "dtl_cmt": "string",
        "adhoc_pay_rate": "decimal(9,2)",
    },
    "body_loc_cd": {
        "body_loc_cd": "bigint",
        "body_loc_desc": "string",
        "loc_typ_cd": "string",
    },
    "ad_seg_typ_cd": {"ad_seg_typ_cd": "string", "ad_seg_typ_desc": "string"},
    "clfn_cstdy_lvl_cd": {"clfn_cstdy_lvl_cd": "string", "clfn_cstdy_title": "string"},
    "wrk_assign_slot": {
        "wrk_slot_id": "bigint",
        "pos_loc_cd": "bigint",
        "job_title_cd": "bigint",
    },
    "pos_loc_cd": {"pos_loc_cd": "bigint", "wrk_loc_desc": "string"},
    "job_title": {
        "job_title_cd": "bigint",
        "job_title_desc": "string",
        "pay_rate": "decimal(9,2)",
    },
}


class IntervalColumns(NamedTuple):
    """Names of the code, start date and end date columns of a history table."""

    code: str
    start: str
    end: str


INTERVAL_TABLES = {
    "ofndr_loc_hist": IntervalColumns("body_loc_cd", "assgn_dt", "end_dt"),
    "ofndr_lgl_stat": IntervalColumns("lgl_stat_cd", "stat_beg_dt", "stat_end_dt"),
    "ad_seg": IntervalColumns("ad_seg_id", "begin_dt", "end_dt"),
    "dio_ofndr_bed": IntervalColumns("bed_id", "strt_dt", "end_dt"),
    "ofndr_clfn": IntervalColumns("base_cstdy_lvl_cd", "effective_date", "end_dt"),
    "wrk_prog_assign": IntervalColumns("wrk_slot_id", "wrk_prog_strt_dt", "end_dt"),
}

# The source types accepted for each declared type.
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "decimal": _INTEGER_TYPES | {"decimal"},
    "date": {"date", "timestamp", "timestamp_ntz"},
    "string": {"string", "char", "varchar", "time", "timestamp", "timestamp_ntz"},
}


class SourceError(ValueError):
    """A source table is unknown, is missing or doesn't match its declared schema."""


class MissingTable(SourceError):
    """A table is not available in the source."""


def get_declared_columns(table: str) -> dict[str, str]:
    """Return the declared column names and types of a source table."""
    if table not in SCHEMAS:
        raise SourceError(
            f"unknown source table {table!r}; the tables are {sorted(SCHEMAS)}"
        )
    return SCHEMAS[table]


def declared_schema(table: str) -> str:
    """Return the schema of a source table as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in get_declared_columns(table).items()
    )


def conform(df: DataFrame, table: str, keep_others: bool = False) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, raising ``SourceError`` on a mismatch.

    Passing the declared schema to a file reader isn't enough, because the reader fills a missing
    column with nulls and the report would then be silently wrong. Timestamps with a time zone
    are converted to UTC, regardless of the session time zone.
    """
    declared = get_declared_columns(table)
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [name for name in declared if name not in actual]
    if missing:
        raise SourceError(
            f"source table {table} lacks the columns {', '.join(missing)}"
        )
    for name, dtype in declared.items():
        if not _is_compatible_type(actual[name], dtype):
            raise SourceError(
                f"column {table}.{name} is {actual[name]}, expected {dtype}"
            )
    exprs = {
        name: _to_utc_sql(name) if actual[name] == "timestamp" else name
        for name in declared
    }
    casts = [
        f"CAST({exprs[name]} AS {dtype}) {name}" for name, dtype in declared.items()
    ]
    if keep_others and len(actual) > len(declared):
        casts.append(f"* EXCEPT ({', '.join(declared)})")
    return df.selectExpr(*casts)


def _to_utc_sql(column: str) -> str:
    return (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )


def _is_compatible_type(actual: str, declared: str) -> bool:
    if actual.startswith("decimal") and actual.endswith(",0)"):
        actual = "bigint"
    return (
        actual == "void"
        or actual.split("(")[0] in _COMPATIBLE_TYPES[declared.split("(")[0]]
    )
