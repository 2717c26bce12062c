"""Clean the location history so that each person has at most one location per day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions import first_that_applies, latest_first
from musterbook.operators import first_per_key, repeat_rows
from musterbook.plans.history import LOCATION
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import Scratch, StoredTable, fresh_folder

log = logging.getLogger(__name__)


def repair_stay_history(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Write and return a location history without overlapping intervals.

    Cleaned rows are written to ``<root>/repaired`` and rejected rows to
    ``<root>/repaired-quarantine`` with a ``reason``. If the two row counts don't reconcile with the
    input, the job fails and publishes neither table.
    """
    history_df = open_records(spark, source)["ofndr_loc_hist"]
    root = root or fresh_folder(spark, "stay-history")
    with Scratch(spark) as scratch:
        cleaned_df = scratch.table(remove_overlaps(history_df))
        rejected_df = _get_rejected_records(history_df, cleaned_df)
        cleaned_count = cleaned_df.count()
        rejected_count = history_df.count() - cleaned_count
        quarantine_table = StoredTable(
            spark, f"{root}/repaired-quarantine", rejected_df.schema
        )
        quarantine_table.overwrite(rejected_df, expected_rows=rejected_count)
        repaired_table = StoredTable(spark, f"{root}/repaired", cleaned_df.schema)
        repaired_table.overwrite(cleaned_df, expected_rows=cleaned_count)
    log.info(
        "stored the repaired history in %s and set %d rows aside", root, rejected_count
    )
    return repaired_table.read()


def remove_overlaps(history_df: DataFrame) -> DataFrame:
    """Keep one valid record per person and start date, and cap its end at the next start date.

    Deduplication prefers the latest end date, then the lowest location code. The original end date
    is preserved in ``recorded_end_dt``. Gaps aren't filled.
    """
    valid_df = (
        _add_rejection_reason(history_df)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
    deduplicated_df = first_per_key(
        valid_df, [PERSON, "assgn_dt"], [latest_first("end_dt"), LOCATION]
    )
    next_start = F.lead("assgn_dt").over(Window.partitionBy(PERSON).orderBy("assgn_dt"))
    return deduplicated_df.select(
        PERSON,
        "assgn_dt",
        LOCATION,
        F.least("end_dt", next_start).alias("end_dt"),
        F.col("end_dt").alias("recorded_end_dt"),
    )


def _add_rejection_reason(history_df: DataFrame) -> DataFrame:
    rejection_rules = {
        "no_person": F.col(PERSON).isNull(),
        "no_location": F.col(LOCATION).isNull(),
        "no_start": F.col("assgn_dt").isNull(),
        "reversed": F.col("end_dt") < F.col("assgn_dt"),
        "zero_length": F.col("end_dt") == F.col("assgn_dt"),
    }
    return history_df.withColumn("reason", first_that_applies(rejection_rules))


def _get_rejected_records(history_df: DataFrame, kept: DataFrame) -> DataFrame:
    """Return invalid records, exact duplicates of kept records, and records dropped by tie-break."""
    kept_originals = kept.withColumn("end_dt", F.col("recorded_end_dt")).select(
        *history_df.columns
    )
    rejected_counts = (
        history_df.withColumn("copies", F.lit(1))
        .union(kept_originals.withColumn("copies", F.lit(-1)))
        .groupBy(*history_df.columns)
        .agg(F.sum("copies").alias("copies"), (F.min("copies") < 0).alias("kept"))
    )
    reason = F.coalesce("reason", F.when(F.col("kept"), "copy").otherwise("displaced"))
    return repeat_rows(
        _add_rejection_reason(rejected_counts)
        .withColumn("reason", reason)
        .drop("kept"),
        "copies",
    )
