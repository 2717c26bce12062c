"""Change data capture for stored history tables, from full extracts that have no entry dates.

A record is the set of rows in a table with the same person, code and start date, using null-safe
equality. Diffing two extracts produces a change log, and only the changed records are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import first_that_applies
from musterbook.operators import join_null_safe, repeat_rows
from musterbook.session import run_concurrently
from musterbook.sources import INTERVAL_TABLES, PERSON, Source, open_records
from musterbook.storage import StoredTable


def store_histories(spark: SparkSession, source: Source, root: str) -> None:
    """Store the six interval tables of an extract under ``root``, keyed by record."""
    records = open_records(spark, source)

    def write_table(table: str) -> None:
        df = records[table]
        StoredTable(
            spark, f"{root}/{table}", df.schema, _get_record_key(table)
        ).overwrite(df)

    run_concurrently(spark, write_table, INTERVAL_TABLES)


def log_changes(
    spark: SparkSession, old_source: Source, new_source: Source, log_root: str
) -> DataFrame:
    """Write changed records and their new rows under ``log_root``, and return one row per record.

    A record has changed if its rows differ in any column or in their duplicate counts. Each is
    marked ``inserted``, ``deleted`` or ``updated``, with ``rows_before`` and ``rows_after`` counts.
    """
    old_records = open_records(spark, old_source)
    new_records = open_records(spark, new_source)

    def write_change_log(table: str) -> DataFrame:
        changes_df = _diff_records(
            old_records[table], new_records[table], _get_record_key(table)
        )
        change_log = StoredTable(spark, f"{log_root}/{table}", changes_df.schema)
        change_log.overwrite(changes_df)
        code_col, start_col, _ = INTERVAL_TABLES[table]
        return change_log.read().select(
            F.lit(table).alias("source_table"),
            PERSON,
            F.col(code_col).cast("string").alias("code"),
            F.col(start_col).alias("start_dt"),
            "change",
            "rows_before",
            "rows_after",
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, write_change_log, INTERVAL_TABLES)
    ).distinct()


def apply_changes(spark: SparkSession, log_root: str, root: str) -> None:
    """Apply the logged upserts and deletes to the stored tables. This is idempotent."""
    change_logs = {
        table: StoredTable(spark, f"{log_root}/{table}").read()
        for table in INTERVAL_TABLES
    }

    def apply_change_log(table: str) -> None:
        deleted_df = change_logs[table].filter(F.col("change") == "deleted")
        target_table = StoredTable(spark, f"{root}/{table}")
        target_table.upsert(
            repeat_rows(change_logs[table], "copies"), removed=deleted_df
        )

    run_concurrently(spark, apply_change_log, INTERVAL_TABLES)


def _get_record_key(table: str) -> list[str]:
    code_col, start_col, _ = INTERVAL_TABLES[table]
    return [PERSON, code_col, start_col]


def _diff_records(old_df: DataFrame, new_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the distinct rows of changed records, with their count in ``new_df`` as ``copies``."""
    row_counts_df = (
        old_df.withColumn("is_new", F.lit(False))
        .union(new_df.withColumn("is_new", F.lit(True)))
        .groupBy(*old_df.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("copies"),
        )
    )
    change_types = {
        "inserted": F.col("rows_before") == 0,
        "deleted": F.col("rows_after") == 0,
    }
    changed_keys_df = (
        row_counts_df.groupBy(*key)
        .agg(
            F.sum("old_copies").alias("rows_before"),
            F.sum("copies").alias("rows_after"),
            F.bool_or(F.col("old_copies") != F.col("copies")).alias("differs"),
        )
        .filter("differs")
        .withColumn("change", first_that_applies(change_types, default="updated"))
    )
    return join_null_safe(row_counts_df, changed_keys_df.drop("differs"), key)
