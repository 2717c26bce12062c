"""Data-quality checks that explain why the report omits, duplicates or mislabels people."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import days_between, first_that_applies
from musterbook.operators import (
    START,
    STOP,
    active_at,
    close_intervals,
    count_distinct_linked,
    count_per_key,
    covered_spans,
    duplicate_keys,
    enrich,
    flag_exists,
    join_summary,
    partition_max,
)
from musterbook.plans.attributes import (
    get_beds_as_of,
    get_custody_levels_as_of,
    get_scheduled_releases,
    get_segregation_as_of,
)
from musterbook.plans.codes import FACILITY_TYPE, LEGAL_STATUS, RACE, SEX
from musterbook.plans.history import LOCATION, get_active_rows, drop_null_person_ids
from musterbook.plans.rosters import (
    PREFERRED_BIRTH_DATE_TYPE,
    select_birth_dates,
    get_current_stays_as_of,
    get_held_people,
    get_legal_statuses_as_of,
    get_residents_as_of,
    get_names_with_birth_record,
)
from musterbook.sources import (
    INTERVAL_TABLES,
    PERSON,
    SCHEMAS,
    Records,
    Source,
    open_records,
)


class ForeignKey(NamedTuple):
    """A child table column that should reference a parent table key."""

    child: str
    column: str
    parent: str
    key: str


_AUDITED_TABLES = [*INTERVAL_TABLES, "ofndr"]

_PERSON_CHILD_TABLES = [
    table for table in SCHEMAS if table != "ofndr" and PERSON in SCHEMAS[table]
]

FOREIGN_KEYS = [
    *(ForeignKey(table, PERSON, "ofndr", PERSON) for table in _PERSON_CHILD_TABLES),
    ForeignKey("ofndr_dob", "name_id", "ofndr_name", "name_id"),
    ForeignKey("ofndr_loc_hist", "body_loc_cd", "body_loc_cd", "body_loc_cd"),
    ForeignKey("ad_seg_typ", "ad_seg_id", "ad_seg", "ad_seg_id"),
    ForeignKey("ad_seg_typ", "ad_seg_typ_cd", "ad_seg_typ_cd", "ad_seg_typ_cd"),
    ForeignKey("dio_ofndr_bed", "bed_id", "dio_bed", "bed_id"),
    ForeignKey(
        "parole_eligibility_dates",
        "parole_elig_tracking_id",
        "parole_eligibility_tracking",
        "parole_elig_tracking_id",
    ),
    ForeignKey(
        "ofndr_clfn", "base_cstdy_lvl_cd", "clfn_cstdy_lvl_cd", "clfn_cstdy_lvl_cd"
    ),
    ForeignKey("wrk_prog_assign", "wrk_slot_id", "wrk_assign_slot", "wrk_slot_id"),
    ForeignKey("wrk_assign_slot", "pos_loc_cd", "pos_loc_cd", "pos_loc_cd"),
    ForeignKey("wrk_assign_slot", "job_title_cd", "job_title", "job_title_cd"),
]


def history_snapshot(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return the rows active on ``as_of`` from all six interval tables, in a common schema."""
    records = open_records(spark, source)
    active = _union_interval_tables(records, records.report_date(as_of)).drop("rest")
    flagged = active.withColumn("was_open", F.col("end_dt").isNull())
    return _with_table_name(close_intervals(flagged, "end_dt", records.today))


def duplicate_records(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Find people with multiple active records in a table, which fans out their report rows."""
    records = open_records(spark, source)
    people = records["ofndr"].select(
        F.lit(_AUDITED_TABLES.index("ofndr")).alias("table"),
        PERSON,
        F.col("race_cd").alias("code"),
        F.col("sex").alias("rest"),
    )
    active = _union_interval_tables(records, records.report_date(as_of))
    combined = active.unionByName(people, allowMissingColumns=True)
    return _with_table_name(
        duplicate_keys(drop_null_person_ids(combined), ["table", PERSON])
    )


def report_row_inflation(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Find people affected by join fan-out in the report, with the record counts that cause it.

    The standard report has ``combinations`` squared rows per person. The combinations are counted
    rather than materialized, so this check is cheap even when the report would be very large.
    """
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    fan_out_sources = {
        "stays": get_current_stays_as_of(records, [report_date]),
        "person_records": records["ofndr"].distinct(),
        "legal_statuses": get_legal_statuses_as_of(records, [report_date]),
        "segregation_types": get_segregation_as_of(records, [report_date]),
        "beds": get_beds_as_of(records, [report_date]),
        "custody_levels": get_custody_levels_as_of(records, [report_date]),
    }
    counts = (count_per_key(df, [PERSON], name) for name, df in fan_out_sources.items())
    combinations = math.prod(F.greatest(name, F.lit(1)) for name in fan_out_sources)
    return (
        enrich(get_held_people(records, report_date), counts, [PERSON])
        .fillna(0)
        .withColumn("combinations", combinations)
        .filter(F.col("combinations") > 1)
    )


def superseded_release_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each scheduled release with the one the report uses, to identify stale schedules."""
    scheduled = get_scheduled_releases(open_records(spark, source))
    days_earlier = days_between("rlse_dt", "release")
    return partition_max(scheduled, [PERSON], "rlse_dt", "release").withColumns(
        {
            "days_earlier": days_earlier,
            "superseded": (days_earlier > 0).eqNullSafe(True),
        }
    )


def interval_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the incomplete, reversed, duplicate and overlapping rows in each interval table."""
    records = open_records(spark, source)
    intervals = _union_interval_tables(records)
    start = F.col("start_dt")
    end = F.col("end_dt")
    copies = F.col("copies")
    metrics = {
        "row_count": copies,
        "no_person": F.when(F.col(PERSON).isNull(), copies),
        "no_start": F.when(start.isNull(), copies),
        "open_rows": F.when(end.isNull(), copies),
        "reversed_rows": F.when(end < start, copies),
        "zero_length": F.when(end == start, copies),
        "surplus_copies": copies - 1,
    }
    table_ids = spark.range(len(INTERVAL_TABLES), numPartitions=1).toDF("table")
    return (
        count_per_key(intervals, intervals.columns, "copies")
        .select("table", *(metric.alias(name) for name, metric in metrics.items()))
        .unionByName(
            _count_overlapping_rows(intervals, records.today), allowMissingColumns=True
        )
        .unionByName(table_ids, allowMissingColumns=True)
        .groupBy("table")
        .agg(*(F.sum(name).alias(name) for name in (*metrics, "overlapping_rows")))
        .fillna(0)
        .transform(_with_table_name)
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphaned references for each foreign key; the report silently drops these.

    All child and parent keys are unioned and aggregated together to avoid twenty separate joins.
    """
    records = open_records(spark, source)

    def select_keys(
        fk_index: int, table: str, column: str, is_child: bool
    ) -> DataFrame:
        numeric_key, string_key = (
            ("NULL", column) if SCHEMAS[table][column] == "string" else (column, "NULL")
        )
        return records[table].selectExpr(
            f"{fk_index} AS link",
            f"bigint({numeric_key}) AS number",
            f"string({string_key}) AS text",
            f"{is_child} AS is_child",
        )

    child_keys = (
        select_keys(i, fk.child, fk.column, True) for i, fk in enumerate(FOREIGN_KEYS)
    )
    parent_keys = (
        select_keys(i, fk.parent, fk.key, False) for i, fk in enumerate(FOREIGN_KEYS)
    )
    placeholder_rows = spark.range(len(FOREIGN_KEYS), numPartitions=1).selectExpr(
        "int(id)", "bigint(NULL)", "string(NULL)", "false"
    )
    key_counts = (
        _union([*child_keys, *parent_keys, placeholder_rows])
        .groupBy("link", "number", "text")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("no_parent"),
        )
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    is_orphan = ~is_null & F.col("no_parent")
    fk_summary = key_counts.groupBy("link").agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
    return fk_summary.select(
        F.lit([fk.child for fk in FOREIGN_KEYS])[F.col("link")].alias("child_table"),
        F.lit([fk.parent for fk in FOREIGN_KEYS])[F.col("link")].alias("parent_table"),
        *fk_summary.columns[1:],
    )


def roster_exclusions(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return people with a current location who are excluded from the report, with a ``reason``."""
    records = open_records(spark, source)
    locations = (
        records["body_loc_cd"]
        .groupBy(LOCATION)
        .agg(
            F.bool_or(F.col("loc_typ_cd").eqNullSafe(FACILITY_TYPE)).alias(
                "in_facility"
            )
        )
    )
    active_stays = get_active_rows(
        records, "ofndr_loc_hist", [records.report_date(as_of)]
    )
    people = (
        join_summary(active_stays, locations, [LOCATION], "left")
        .groupBy(PERSON)
        .agg(
            F.bool_or("in_facility").alias("in_facility"),
            F.max("assgn_dt").alias("latest_assgn_dt"),
        )
    )
    people = flag_exists(people, records["ofndr"], [PERSON], "has_person_record")
    people = flag_exists(
        people, get_names_with_birth_record(records), [PERSON], "has_birth_record"
    )
    reason = first_that_applies(
        {
            "unknown_location": F.col("in_facility").isNull(),
            "not_a_facility": ~F.col("in_facility"),
            "no_person_record": ~F.col("has_person_record"),
            "no_birth_record": ~F.col("has_birth_record"),
        }
    )
    return people.select(PERSON, reason.alias("reason"), "latest_assgn_dt").dropna(
        subset="reason"
    )


def birth_date_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return people with conflicting birth dates, along with the date the report selects."""
    records = open_records(spark, source)
    names = drop_null_person_ids(records["ofndr_name"]).distinct()
    is_preferred = F.col("dob_typ_cd").eqNullSafe(PREFERRED_BIRTH_DATE_TYPE)
    recorded_dobs = (
        records["ofndr_dob"]
        .filter(F.col("name_id").isNotNull() & F.col("dob").isNotNull())
        .groupBy("name_id", "dob")
        .agg(
            F.lit(True).alias("distinct_dobs"),
            F.bool_or(is_preferred).alias("preferred_dobs"),
        )
    )
    dob_range_by_name = recorded_dobs.groupBy("name_id").agg(
        F.min("dob").alias("earliest_dob"), F.max("dob").alias("latest_dob")
    )
    conflicts = (
        join_summary(names, dob_range_by_name, ["name_id"])
        .groupBy(PERSON)
        .agg(
            F.min("earliest_dob").alias("earliest_dob"),
            F.max("latest_dob").alias("latest_dob"),
        )
        .withColumn("spread_days", days_between("earliest_dob", "latest_dob"))
        .filter(F.col("spread_days") > 0)
    )
    counts = count_distinct_linked(
        names,
        recorded_dobs,
        PERSON,
        "name_id",
        "dob",
        ["distinct_dobs", "preferred_dobs"],
    )
    selected_dobs = select_birth_dates(records).withColumnRenamed("dob", "chosen_dob")
    return counts.join(conflicts, PERSON).join(selected_dobs, PERSON)


def defaulted_code_audit(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count people per null or unmapped code that falls back to a default label in the report."""
    records = open_records(spark, source)
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("raw")[name].alias("raw_code"),
            F.lit(code_map.default).alias("default_label"),
            code_map.lists(F.col("raw")[name]).alias("listed"),
        )
        for name, code_map in {
            "sex": SEX,
            "lgl_stat_cd": LEGAL_STATUS,
            "race_cd": RACE,
        }.items()
    ]
    return (
        get_residents_as_of(records, [records.report_date(as_of)])
        .select(PERSON, F.inline(F.array(*fields)))
        .filter(~F.col("listed"))
        .groupBy("field", "raw_code", "default_label")
        .agg(F.count_distinct(PERSON).alias("people"))
    )


def _count_overlapping_rows(rows: DataFrame, today: date) -> DataFrame:
    """Count rows that overlap another row of the same person and table, grouped by start date."""
    spans_by_start = (
        covered_spans(drop_null_person_ids(rows), "start_dt", "end_dt", today)
        .groupBy("table", PERSON, START)
        .agg(F.max(STOP).alias(STOP), F.count("*").alias("rows"))
    )
    window = Window.partitionBy(PERSON, "table").orderBy(START)
    has_overlap = (
        (F.col("rows") > 1)
        | (
            F.max(STOP).over(window.rowsBetween(Window.unboundedPreceding, -1))
            > F.col(START)
        )
        | (F.lead(START).over(window) < F.col(STOP))
    )
    return spans_by_start.select(
        "table", F.when(has_overlap, F.col("rows")).alias("overlapping_rows")
    )


def _with_table_name(rows: DataFrame) -> DataFrame:
    """Replace the integer table index used during shuffles with the table name."""
    table_name = F.lit(_AUDITED_TABLES)[F.col("table")]
    return rows.withColumn("table", table_name).withColumnRenamed(
        "table", "source_table"
    )


def _union_interval_tables(records: Records, as_of: date | None = None) -> DataFrame:
    """Union the interval tables in a common schema, serializing extra columns into ``rest``.

    If ``as_of`` is given, only rows active on that date are included.
    """
    dfs = []
    for table, (code_col, start_col, end_col) in INTERVAL_TABLES.items():
        df = records[table]
        if as_of is not None:
            df = active_at(df, start_col, end_col, as_of, records.today)
        extra_cols = [
            name
            for name in SCHEMAS[table]
            if name not in (PERSON, code_col, start_col, end_col)
        ]
        dfs.append(
            df.select(
                F.lit(_AUDITED_TABLES.index(table)).alias("table"),
                PERSON,
                F.col(code_col).cast("string").alias("code"),
                F.col(start_col).alias("start_dt"),
                F.col(end_col).alias("end_dt"),
                _serialize_columns(extra_cols).alias("rest"),
            )
        )
    return _union(dfs)


def _serialize_columns(columns: list[str]) -> Column:
    """Serialize columns to a JSON string that is equal for two rows iff all the columns match."""
    return F.to_json(F.struct(*columns)) if columns else F.lit(None).cast("string")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
