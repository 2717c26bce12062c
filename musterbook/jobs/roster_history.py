"""Build a type 2 slowly changing dimension (SCD) table from month-end roster snapshots."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from musterbook.dates import DateLike, month_end, month_ends, to_date
from musterbook.functions import date_literal
from musterbook.operators import AS_OF
from musterbook.plans.rosters import get_residents_as_of
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import StoredTable, fresh_folder, materialize

log = logging.getLogger(__name__)

STATE_COLUMNS = [PERSON, "facility", "legal_status"]

HISTORY_SCHEMA = (
    StructType()
    .add(PERSON, LongType())
    .add("facility", StringType())
    .add("legal_status", StringType())
    .add("valid_from", DateType())
    .add("valid_to", DateType())
)


def roster_history_merge(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    first_month: DateLike | None = None,
    last_month: DateLike | None = None,
) -> DataFrame:
    """Merge month-end rosters into the history table at ``root`` and return the history.

    Each row records a person's facility and legal status at every month end from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive, null for current rows). A new history starts at
    ``first_month`` and covers six months by default. An existing history resumes after its last
    completed month.
    """
    records = open_records(spark, source)
    root = root or fresh_folder(spark, "roster-history")
    table = StoredTable(spark, root, HISTORY_SCHEMA, key=[*STATE_COLUMNS, "valid_from"])
    last_date = month_end(records.report_date(last_month))
    if table.has_reached(last_date.isoformat()):
        return table.read()
    if table.progress is not None:
        first_month = month_end(to_date(table.progress), 1)
    days = month_ends(
        month_end(last_date, -5) if first_month is None else to_date(first_month),
        last_date,
    )
    rosters_df = get_residents_as_of(records, days).select(
        AS_OF, PERSON, "facility", "lgl_stat_cd"
    )
    snapshots_df = materialize(rosters_df.toDF(AS_OF, *STATE_COLUMNS))
    for day in days:
        merge_roster(table, snapshots_df.filter(F.col(AS_OF) == date_literal(day)), day)
        log.info("merged the roster of %s into %s", day, root)
    return table.read()


def merge_roster(table: StoredTable, snapshot_df: DataFrame, day: date) -> None:
    """Close current rows missing from the snapshot for ``day`` and insert new ones.

    Unchanged rows aren't rewritten.
    """
    if table.has_reached(day.isoformat()):
        return
    comparison_df = (
        table.read()
        .filter(F.col("valid_to").isNull())
        .unionByName(
            snapshot_df.select(*STATE_COLUMNS, F.lit(True).alias("present")),
            allowMissingColumns=True,
        )
        .groupBy(*STATE_COLUMNS)
        .agg(F.max("valid_from").alias("valid_from"), F.max("present").alias("present"))
    )
    is_new = F.col("valid_from").isNull()
    is_removed = F.col("present").isNull()
    changes_df = comparison_df.filter(is_new | is_removed).select(
        *STATE_COLUMNS,
        F.coalesce("valid_from", date_literal(day)).alias("valid_from"),
        F.when(is_removed, date_literal(day)).alias("valid_to"),
    )
    table.upsert(changes_df, progress=day.isoformat())
