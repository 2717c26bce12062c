"""Base views over the history tables, shared by many plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators import START, STOP, active_on, count_per_key, covered_spans
from musterbook.plans.codes import FACILITY_TYPE
from musterbook.sources import INTERVAL_TABLES, PERSON, Records

LOCATION = "body_loc_cd"


def facilities(records: Records) -> DataFrame:
    """Return the location code and raw name of each correctional facility."""
    locations = records["body_loc_cd"].filter(F.col("loc_typ_cd") == FACILITY_TYPE)
    return locations.filter(F.col(LOCATION).isNotNull()).select(
        LOCATION, "body_loc_desc"
    )


def drop_null_person_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null person ID."""
    return df.filter(F.col(PERSON).isNotNull())


def get_stays(records: Records) -> DataFrame:
    """Return the location records that place a person in a facility."""
    location_history = drop_null_person_ids(records["ofndr_loc_hist"])
    return location_history.join(facilities(records), LOCATION, "left_semi").select(
        *location_history.columns
    )


def get_stay_spans(records: Records, since: date | None = None) -> DataFrame:
    """Return each stay as a span with its person and location, clipped to days before today."""
    return covered_spans(get_stays(records), "assgn_dt", "end_dt", records.today, since)


def get_person_spans(records: Records, table_name: str) -> DataFrame:
    """Return an interval table's rows as spans with person and code, clipped to days before today."""
    code_col, start_col, end_col = INTERVAL_TABLES[table_name]
    spans = covered_spans(
        drop_null_person_ids(records[table_name]), start_col, end_col, records.today
    )
    return spans.select(PERSON, code_col, START, STOP)


def get_active_rows(
    records: Records, table_name: str, dates: Sequence[date]
) -> DataFrame:
    """Return an interval table's rows with a person ID, once per ``as_of`` date they are active."""
    _, start_col, end_col = INTERVAL_TABLES[table_name]
    return active_on(
        drop_null_person_ids(records[table_name]),
        start_col,
        end_col,
        dates,
        records.today,
    )


def count_daily_filings(filings: DataFrame) -> DataFrame:
    """Count disciplinary ``filings`` per person and ``filing_dt``."""
    valid_filings = drop_null_person_ids(filings).filter(F.col("filing_dt").isNotNull())
    return count_per_key(valid_filings, [PERSON, "filing_dt"], "filings")
