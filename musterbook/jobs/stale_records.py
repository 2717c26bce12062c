"""Close bed, segregation and job records that remain open after a discharge.

If left open, such a record is treated as active again when the person is readmitted, and the report
then shows a bed or job from an earlier custody spell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators import START, STOP, join_within
from musterbook.plans.movements import is_ongoing, get_custody_spells
from musterbook.session import run_concurrently
from musterbook.sources import INTERVAL_TABLES, PERSON, Records, Source, open_records
from musterbook.storage import Scratch, StoredTable, fresh_folder

TABLES_CLOSED_BY_DISCHARGE = ("ad_seg", "dio_ofndr_bed", "wrk_prog_assign")


def close_stale_records(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Write corrected copies of the three tables under ``root`` and return the corrections.

    A record is stale if it starts during a completed custody spell and either ends after it or has
    no end date. Its end date is set to the discharge date; transfers don't close records. All other
    rows and values are copied unchanged, so rerunning on the copies yields no further corrections.

    The log in ``<root>/corrections`` has one row per stale record, including duplicates, with its
    original and corrected end dates. ``revived`` is true if it overlapped the person's next spell.
    """
    records = open_records(spark, source)
    root = root or fresh_folder(spark, "closed")
    with Scratch(spark) as scratch:
        completed_spells = scratch.table(_get_completed_spells(records))

        def correct_table(name: str) -> DataFrame:
            source_df, (code_col, start_col, end_col) = (
                records[name],
                INTERVAL_TABLES[name],
            )
            joined_df = scratch.table(
                join_within(source_df, completed_spells, [PERSON], start_col, "left")
            )
            output_table = StoredTable(spark, f"{root}/{name}", source_df.schema)
            output_table.overwrite(
                joined_df.withColumn(end_col, F.least(end_col, STOP)),
                expected_rows=source_df.count(),
            )
            return joined_df.filter(_ends_after(end_col, STOP)).select(
                F.lit(name).alias("source_table"),
                PERSON,
                F.col(code_col).alias("code"),
                F.col(start_col).alias("start_dt"),
                F.col(end_col).alias("recorded_end_dt"),
                F.col(STOP).alias("end_dt"),
                _ends_after(end_col, "next_start").alias("revived"),
            )

        corrections_df = reduce(
            DataFrame.union,
            run_concurrently(spark, correct_table, TABLES_CLOSED_BY_DISCHARGE),
        )
        corrections_table = StoredTable(
            spark, f"{root}/corrections", corrections_df.schema
        )
        corrections_table.overwrite(corrections_df)
    return corrections_table.read()


def _get_completed_spells(records: Records) -> DataFrame:
    next_start = F.lead(START).over(Window.partitionBy(PERSON).orderBy(START))
    return (
        get_custody_spells(records)
        .withColumn("next_start", next_start)
        .filter(~is_ongoing(records))
    )


def _ends_after(end: str, date_col: str) -> Column:
    """Return whether ``date_col`` is non-null and the record is open-ended or ends after it."""
    return F.col(date_col).isNotNull() & (
        F.col(end).isNull() | (F.col(end) > F.col(date_col))
    )
