"""Enforce data retention by purging all records of people who left custody before a cutoff date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike, month_end, to_date
from musterbook.functions import date_literal
from musterbook.operators import flag_exists
from musterbook.plans.dossiers import list_outdated_dossier_folders, store_dossiers
from musterbook.plans.history import drop_null_person_ids
from musterbook.session import run_concurrently
from musterbook.sources import PERSON, SCHEMAS, Source, open_records
from musterbook.storage import Scratch, StoredTable, fresh_folder

RETENTION_MONTHS = 60

# Maps each child table without a person ID to its parent table and join key.
PARENT_TABLES = {
    "ofndr_dob": ("ofndr_name", "name_id"),
    "ad_seg_typ": ("ad_seg", "ad_seg_id"),
    "parole_eligibility_dates": (
        "parole_eligibility_tracking",
        "parole_elig_tracking_id",
    ),
}

PERSONAL_TABLES = [
    *PARENT_TABLES,
    *(name for name, columns in SCHEMAS.items() if PERSON in columns),
]

_LOCATION_TABLE = "ofndr_loc_hist"
_EXPIRED_COLUMN = "_expired"
_PURGE_SUMMARY_SCHEMA = (
    "source_table string, rows_before long, rows_removed long, rows_after long"
)


class IncompletePurge(RuntimeError):
    """Raised when tables are purged but ``folders`` from earlier runs may still hold purged data.

    ``counts`` holds the per-table row counts that a complete purge would have returned.
    """

    def __init__(self, folders: list[str], counts: DataFrame) -> None:
        super().__init__(
            "\n".join(["the purge is incomplete until you delete:", *folders])
        )
        self.folders, self.counts = folders, counts


def purge_expired(tables: Mapping[str, StoredTable], cutoff: DateLike) -> DataFrame:
    """Delete expired people from the stored ``PERSONAL_TABLES`` and return per-table row counts.

    A person is expired if they have location records and all of them started and ended before
    ``cutoff``. A child row is deleted when all of its parent rows are. A table is overwritten only
    if its retained and deleted row counts reconcile. Reports from the cutoff onward are unaffected.

    Child tables are purged before their parents, and the location table last, so rerunning an
    interrupted purge finds the same expired people.

    Superseded files are deleted only if these ``StoredTable`` instances wrote them. Files from
    earlier runs must be deleted manually; until then, every call raises ``IncompletePurge`` listing
    them.
    """
    counts = _purge_tables(tables, cutoff)
    return _validate_purge_complete(counts, tables, [])


def purge_landed(spark: SparkSession, root: str, cutoff: DateLike) -> DataFrame:
    """Purge the tables under ``root`` as ``purge_expired`` does, then rebuild outdated dossiers."""
    tables = {name: StoredTable(spark, f"{root}/{name}") for name in PERSONAL_TABLES}
    counts = _purge_tables(tables, cutoff)
    if list_outdated_dossier_folders(spark, root):
        store_dossiers(spark, root)
    return _validate_purge_complete(
        counts, tables, list_outdated_dossier_folders(spark, root)
    )


def store_personal_tables(
    spark: SparkSession, source: Source, root: str
) -> dict[str, StoredTable]:
    """Copy the ``PERSONAL_TABLES`` of a source to stored tables under ``root``."""
    records = open_records(spark, source)

    def copy_table(name: str) -> StoredTable:
        table = StoredTable(spark, f"{root}/{name}", records[name].schema)
        table.overwrite(records[name])
        return table

    return dict(
        zip(PERSONAL_TABLES, run_concurrently(spark, copy_table, PERSONAL_TABLES))
    )


def purge_copies(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Copy the personal tables and purge the copies, by default with a five-year retention period."""
    records = open_records(spark, source)
    if cutoff is None:
        cutoff_month_end = month_end(records.today, -RETENTION_MONTHS)
        cutoff = cutoff_month_end.replace(
            day=min(records.today.day, cutoff_month_end.day)
        )
    tables = store_personal_tables(
        spark, records, root or fresh_folder(spark, "retained")
    )
    return purge_expired(tables, cutoff)


def _purge_tables(tables: Mapping[str, StoredTable], cutoff: DateLike) -> DataFrame:
    spark = tables[_LOCATION_TABLE].spark
    other_tables = [
        name
        for name in PERSONAL_TABLES
        if name not in (*PARENT_TABLES, _LOCATION_TABLE)
    ]
    with Scratch(spark) as scratch:
        expired_people = scratch.table(
            _find_expired_people(tables[_LOCATION_TABLE].read(), to_date(cutoff))
        )

        def purge_table(name: str) -> tuple[str, int, int, int]:
            table = tables[name]
            flagged_df = _flag_expired_rows(tables, name, expired_people)
            total_count, expired_count = flagged_df.agg(
                F.count("*"), F.count_if(_EXPIRED_COLUMN)
            ).first()
            if expired_count:
                table.overwrite(
                    flagged_df.filter(~F.col(_EXPIRED_COLUMN)),
                    expected_rows=total_count - expired_count,
                )
            table.remove_own_unused_folders()
            return name, total_count, expired_count, table.read().count()

        results = [
            run_concurrently(spark, purge_table, batch)
            for batch in (PARENT_TABLES, other_tables, [_LOCATION_TABLE])
        ]
    return spark.createDataFrame(
        [counts for batch_counts in results for counts in batch_counts],
        _PURGE_SUMMARY_SCHEMA,
    )


def _validate_purge_complete(
    counts: DataFrame, tables: Mapping[str, StoredTable], extra_folders: list[str]
) -> DataFrame:
    if (
        stale_folders := [
            path for table in tables.values() for path in table.unused_folders()
        ]
        + extra_folders
    ):
        raise IncompletePurge(stale_folders, counts)
    return counts


def _find_expired_people(locations_df: DataFrame, cutoff: date) -> DataFrame:
    is_before_cutoff = (F.col("assgn_dt") < date_literal(cutoff)) & (
        F.col("end_dt") < date_literal(cutoff)
    )
    all_before_cutoff = F.bool_and(is_before_cutoff.eqNullSafe(True)).alias(
        _EXPIRED_COLUMN
    )
    return (
        drop_null_person_ids(locations_df)
        .groupBy(PERSON)
        .agg(all_before_cutoff)
        .filter(_EXPIRED_COLUMN)
        .select(PERSON)
    )


def _flag_expired_rows(
    tables: Mapping[str, StoredTable], name: str, expired_people: DataFrame
) -> DataFrame:
    """Return a table's rows with a boolean column marking those to delete."""
    if name not in PARENT_TABLES:
        return flag_exists(
            tables[name].read(), expired_people, [PERSON], _EXPIRED_COLUMN
        )
    parent, join_key = PARENT_TABLES[name]
    parent_keys = (
        _flag_expired_rows(tables, parent, expired_people)
        .groupBy(join_key)
        .agg(F.bool_and(_EXPIRED_COLUMN).alias(_EXPIRED_COLUMN))
    )
    return flag_exists(
        tables[name].read(),
        parent_keys.filter(_EXPIRED_COLUMN),
        [join_key],
        _EXPIRED_COLUMN,
    )
