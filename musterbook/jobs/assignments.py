"""Incremental upserts that keep the latest version of each work assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions import first_that_applies
from musterbook.operators import count_per_key
from musterbook.sources import PERSON, SCHEMAS, conform
from musterbook.storage import Buckets, StoredTable

ASSIGNMENT_KEY = [PERSON, "wrk_slot_id", "wrk_prog_strt_dt"]

# The latest update wins. Ties go to the greatest remaining values, so batch order doesn't matter.
_PRECEDENCE_COLUMNS = [
    "updt_dt",
    *(
        name
        for name in SCHEMAS["wrk_prog_assign"]
        if name not in (*ASSIGNMENT_KEY, "updt_dt")
    ),
]


def upsert_work_assignments(
    batch_df: DataFrame, batch_name: str, root: str, buckets: Buckets = Buckets(PERSON)
) -> StoredTable:
    """Upsert a batch of assignment records into ``<root>/assignments`` and return the table.

    Only new assignments and newer versions are written. Rows with a null key column go to
    ``<root>/assignments-quarantine`` with ``batch_name`` and their row count in ``copies``; another
    batch with the same name adds to them. Batches may arrive in any order, and reapplying one is
    idempotent for both tables, even after an interruption.
    """
    spark = batch_df.sparkSession
    conformed_df = conform(batch_df, "wrk_prog_assign")
    reject_reason = first_that_applies(
        {f"no_{name}": F.col(name).isNull() for name in ASSIGNMENT_KEY}
    )
    invalid_df = conformed_df.filter(reject_reason.isNotNull()).withColumn(
        "batch", F.lit(batch_name)
    )
    quarantine_df = count_per_key(invalid_df, invalid_df.columns, "copies").withColumn(
        "reason", reject_reason
    )
    path = f"{root}/assignments"
    StoredTable(
        spark, f"{path}-quarantine", quarantine_df.schema, invalid_df.columns
    ).upsert(quarantine_df)

    table = StoredTable(spark, path, conformed_df.schema, ASSIGNMENT_KEY, buckets)
    valid_df = conformed_df.filter(reject_reason.isNull())
    table.upsert(
        _get_newer_edits(
            table.read(among=valid_df.select(*ASSIGNMENT_KEY).distinct()), valid_df
        )
    )
    return table


def _get_newer_edits(stored_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return each assignment's highest-precedence edit, if new or newer than the stored version."""
    version = F.struct(*_PRECEDENCE_COLUMNS).alias("version")
    return (
        edits_df.withColumn("is_stored", F.lit(False))
        .union(stored_df.withColumn("is_stored", F.lit(True)))
        .groupBy(*ASSIGNMENT_KEY)
        .agg(F.max(F.struct(version, "is_stored")).alias("winner"))
        .filter(~F.col("winner.is_stored"))
        .select(*ASSIGNMENT_KEY, "winner.version.*")
    )
