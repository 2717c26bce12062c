"""Incrementally update a stored report with late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import first_that_applies
from musterbook.operators import restrict_to
from musterbook.plans.report import REPORT_SCHEMA, institutional_report
from musterbook.sources import PERSON, SCHEMAS, Records, Source, conform, open_records
from musterbook.storage import StoredTable, materialize

# Maps each table without a person ID to the lookup table and join key that resolve it.
_PERSON_JOIN_PATHS = {
    "ofndr_dob": ("ofndr_name", "name_id"),
    "ad_seg_typ": ("ad_seg", "ad_seg_id"),
    "dio_bed": ("dio_ofndr_bed", "bed_id"),
    "parole_eligibility_dates": (
        "parole_eligibility_tracking",
        "parole_elig_tracking_id",
    ),
}


def store_report(
    spark: SparkSession, source: Source, path: str, as_of: DateLike | None = None
) -> StoredTable:
    """Write the report and its as-of date to a keyed table that supports later upserts."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    table = StoredTable(spark, path, REPORT_SCHEMA, key=[PERSON])
    table.overwrite(
        institutional_report(spark, records, report_date),
        progress=report_date.isoformat(),
    )
    return table


def merge_late_records(
    spark: SparkSession,
    source: Source,
    path: str,
    late_records: Mapping[str, DataFrame],
) -> DataFrame:
    """Update the stored report at ``path`` and return the people whose rows changed.

    ``source`` is the current source data. ``late_records`` maps table names to the records inserted
    or corrected since the report was stored. Only affected people are recomputed and only those
    whose rows changed are written, so the merge is idempotent.
    """
    records = open_records(spark, source)
    table = StoredTable(spark, path)
    affected_people = materialize(_get_affected_people(records, late_records))

    def filter_to_affected(table_name: str, df: DataFrame) -> DataFrame:
        return (
            df.join(affected_people, PERSON, "left_semi")
            if PERSON in SCHEMAS[table_name]
            else df
        )

    recomputed_df = materialize(
        institutional_report(
            spark, records.transform(filter_to_affected), table.progress
        )
    )
    changes_df = materialize(
        _diff_by_person(table.read(among=affected_people), recomputed_df)
    )
    if not changes_df.isEmpty():
        removed_df = changes_df.filter(F.col("rows_after") == 0)
        table.upsert(
            recomputed_df.join(changes_df, PERSON, "left_semi"), removed=removed_df
        )
    return changes_df


def _get_affected_people(
    records: Records, late_records: Mapping[str, DataFrame]
) -> DataFrame:
    person_id_dfs = [records["ofndr"].select(PERSON).filter(F.lit(False))]
    for table_name, raw_df in late_records.items():
        df = conform(raw_df, table_name)
        if table_name in _PERSON_JOIN_PATHS:
            lookup_table, join_key = _PERSON_JOIN_PATHS[table_name]
            df = restrict_to(records[lookup_table], df, [join_key])
        if PERSON not in df.columns:
            raise ValueError(
                f"a change to the code table {table_name} needs a new report, not a merge"
            )
        person_id_dfs.append(df.select(PERSON))
    return reduce(DataFrame.union, person_id_dfs).dropna().distinct()


def _diff_by_person(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per person whose rows differ in any value or in their duplicate count."""
    is_new = F.col("is_new")
    row_counts = (
        before_df.withColumn("is_new", F.lit(False))
        .union(after_df.withColumn("is_new", F.lit(True)))
        .groupBy(*REPORT_SCHEMA.names)
        .agg(F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after"))
    )
    person_summary = row_counts.groupBy(PERSON).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.max(F.when(F.col("before") > 0, F.col("writeups"))).alias("writeups_before"),
        F.max(F.when(F.col("after") > 0, F.col("writeups"))).alias("writeups_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change_type = first_that_applies(
        {"inserted": F.col("rows_before") == 0, "removed": F.col("rows_after") == 0},
        "updated",
    )
    count_columns = ["rows_before", "rows_after", "writeups_before", "writeups_after"]
    return person_summary.filter("differs").select(
        PERSON, change_type.alias("change"), *count_columns
    )
