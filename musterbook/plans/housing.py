"""Bed occupancy metrics and bed assignment checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.operators import (
    START,
    STOP,
    count_cover,
    count_distinct_linked,
    flag_exists,
    join_null_safe,
    mark_runs,
    merge_spans,
    span_days,
    subtract_spans,
    summarize_runs,
)
from musterbook.plans.history import get_active_rows, get_person_spans, get_stay_spans
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import materialize

BED_ID = "bed_id"


def bed_occupancy(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count the beds, occupied beds and occupants of each housing section on ``as_of``."""
    records = open_records(spark, source)
    has_bed_id = F.col(BED_ID).isNotNull()
    section = F.trim("p_house_sctn_name").alias("section")
    beds = records["dio_bed"].filter(has_bed_id).select(section, BED_ID).distinct()
    assignments = get_active_rows(
        records, "dio_ofndr_bed", [records.report_date(as_of)]
    ).filter(has_bed_id)
    occupants = materialize(
        assignments.select(BED_ID, PERSON, F.lit(True).alias("people")).distinct()
    )
    bed_counts = (
        flag_exists(beds, occupants, [BED_ID], "occupied")
        .groupBy("section")
        .agg(F.count("*").alias("beds"), F.count_if("occupied").alias("occupied_beds"))
    )
    occupant_counts = count_distinct_linked(
        beds, occupants, "section", BED_ID, PERSON, ["people"]
    )
    return (
        join_null_safe(bed_counts, occupant_counts, ["section"], "left")
        .fillna({"people": 0})
        .withColumn("occupancy", F.col("occupied_beds") / F.col("beds"))
    )


def double_booked_beds(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which a bed was assigned to multiple people, with the peak occupant count."""
    assignments = get_person_spans(open_records(spark, source), "dio_ofndr_bed")
    occupancy = merge_spans(
        assignments.filter(F.col(BED_ID).isNotNull()), [BED_ID, PERSON]
    )
    overlaps = count_cover(occupancy, [BED_ID], people=F.lit(True)).filter(
        F.col("people") > 1
    )
    peak = F.max("people").alias("people")
    runs = summarize_runs(mark_runs(overlaps, [BED_ID], carried=[peak]), [BED_ID], peak)
    return runs.withColumnsRenamed(
        {START: "run_start", STOP: "run_end", "people": "peak_people"}
    )


def bed_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which a person was held in a facility with no bed assignment."""
    records = open_records(spark, source)
    gaps = subtract_spans(
        get_stay_spans(records), get_person_spans(records, "dio_ofndr_bed"), [PERSON]
    )
    return gaps.select(
        PERSON,
        F.col(START).alias("gap_start"),
        F.col(STOP).alias("gap_end"),
        span_days().alias("days"),
    )
