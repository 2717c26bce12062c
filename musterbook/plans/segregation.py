"""Time spent in segregation and the disciplinary filings that preceded it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions import days_between, year_of
from musterbook.operators import (
    RUN,
    START,
    STOP,
    count_events_within,
    intersect_spans,
    mark_runs,
    merge_spans,
    span_days,
    span_edges,
    split_by_period,
    summarize_runs,
)
from musterbook.plans.attributes import get_segregation_types
from musterbook.plans.history import get_person_spans
from musterbook.plans.movements import is_ongoing
from musterbook.sources import PERSON, Records, Source, open_records

EPISODE_ID = "ad_seg_id"


def prolonged_segregation(
    spark: SparkSession, source: Source, longer_than: int = 15
) -> DataFrame:
    """Find continuous segregation periods over ``longer_than`` days, merged across episodes."""
    records = open_records(spark, source)
    episodes = get_person_spans(records, "ad_seg")
    runs = mark_runs(episodes, [PERSON]).select(PERSON, START, RUN)
    run_summaries = summarize_runs(
        episodes.join(runs, [PERSON, START]),
        [PERSON],
        F.count_distinct(EPISODE_ID).alias("episodes"),
    )
    return run_summaries.filter(span_days() > longer_than).select(
        PERSON,
        F.col(START).alias("run_start"),
        F.col(STOP).alias("run_end"),
        span_days().alias("days"),
        "episodes",
        is_ongoing(records).alias("ongoing"),
    )


def segregation_days_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Sum person-days in segregation by year and by the type in effect on each day.

    Days before an episode's first known type are counted under a null type.
    """
    records = open_records(spark, source)
    episodes = get_person_spans(records, "ad_seg")
    episodes_with_id = episodes.filter(F.col(EPISODE_ID).isNotNull())
    typed_spans = intersect_spans(
        _split_by_segregation_type(records, episodes_with_id),
        episodes_with_id,
        [EPISODE_ID],
        salted=True,
    )
    spans = typed_spans.unionByName(
        episodes.filter(F.col(EPISODE_ID).isNull()), allowMissingColumns=True
    )
    return (
        split_by_period(merge_spans(spans, [PERSON, "seg_type"]), "year", "year")
        .groupBy(year_of("year").alias("year"), "seg_type")
        .agg(
            F.sum(span_days()).alias("person_days"),
            F.count_distinct(PERSON).alias("people"),
        )
    )


def segregation_after_filing(
    spark: SparkSession, source: Source, days: int = 7
) -> DataFrame:
    """Count filings on each segregation placement's start date and the preceding ``days`` days."""
    records = open_records(spark, source)
    placements = (
        records["ad_seg"].select(EPISODE_ID, PERSON, "begin_dt").dropna().distinct()
    )
    lookback_spans = placements.withColumns(
        {START: F.date_sub("begin_dt", days), STOP: F.date_add("begin_dt", 1)}
    )
    filings = records["dcpln_case"].withColumn("filings", F.lit(1))
    return count_events_within(
        lookback_spans, filings, [PERSON], "filing_dt", "filings"
    ).select(
        *placements.columns,
        "filings",
        F.col("filing_dt").alias("last_filing_dt"),
        days_between("filing_dt", "begin_dt").alias("days_since"),
    )


def _split_by_segregation_type(records: Records, episodes: DataFrame) -> DataFrame:
    """Split each episode into spans by the active ``seg_type``, with one span per tied type."""
    type_changes = get_segregation_types(records).select(
        EPISODE_ID, F.col("begin_dt").alias("day"), "ad_seg"
    )
    # Each day's collected set is bounded by the size of the type lookup table.
    events = (
        span_edges(episodes, [EPISODE_ID])
        .unionByName(type_changes.dropna(), allowMissingColumns=True)
        .groupBy(EPISODE_ID, "day")
        .agg(F.sum("step").alias("step"), F.collect_set("ad_seg").alias("types"))
    )
    episode_window = Window.partitionBy(EPISODE_ID).orderBy("day")
    new_types = F.when(F.size("types") > 0, F.col("types"))
    segments = events.select(
        EPISODE_ID,
        F.col("day").alias(START),
        F.lead("day").over(episode_window).alias(STOP),
        F.sum("step").over(episode_window).alias("under_way"),
        F.last(new_types, ignorenulls=True).over(episode_window).alias("types"),
    )
    typed_spans = segments.filter(F.col("under_way") > 0).withColumn(
        "seg_type", F.explode_outer("types")
    )
    return merge_spans(typed_spans, [EPISODE_ID, "seg_type"])
