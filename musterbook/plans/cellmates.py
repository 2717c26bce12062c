"""Cellmate pairs, cellmate networks and contact tracing.

A cell is identified by its trimmed, non-empty section name and cell ID. Beds missing either,
such as those in a booking area, are excluded.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import ONE_DAY, DateLike, month_end, to_date
from musterbook.functions import date_literal
from musterbook.operators import (
    START,
    STOP,
    connected_components,
    count_met,
    covered_spans,
    decode,
    filter_dates,
    intersect_spans,
    join_summary,
    meeting_edges,
    merge_spans,
    span_days,
)
from musterbook.plans.history import drop_null_person_ids
from musterbook.plans.housing import BED_ID
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import Scratch, materialize, temporary_folder

CELL_KEY = ["section", "cell"]
PAIR_KEY = ["person_a", "person_b"]


def cellmate_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every pair of people who ever shared a cell, with the number of shared days."""
    records = open_records(spark, source)
    overlaps = _find_cellmate_overlaps(
        materialize(get_cell_spans(records, None, records.today))
    )
    return (
        merge_spans(overlaps, PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(span_days()).alias("shared_days"),
            F.min(START).alias("first_day"),
            F.date_sub(F.max(STOP), 1).alias("last_day"),
        )
    )


def cellmate_networks(
    spark: SparkSession, source: Source, as_of: DateLike | None = None, months: int = 12
) -> DataFrame:
    """Find the connected components of the cellmate graph for the ``months`` up to ``as_of``.

    ``network_id`` is the component's lowest person ID; ``cellmates`` counts direct neighbors.
    """
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    cell_spans = get_cell_spans(
        records, month_end(report_date, -months) + ONE_DAY, report_date + ONE_DAY
    )
    cell_key = F.to_json(F.array(*CELL_KEY)).alias("cell")
    spans = materialize(cell_spans.select(PERSON, cell_key, START, STOP))
    edges = meeting_edges(spans, PERSON, "cell")
    members = connected_components(edges).withColumnRenamed("node", PERSON)
    networks = members.groupBy("component").agg(
        F.min(PERSON).alias("network_id"), F.count("*").alias("network_size")
    )
    return (
        join_summary(members, networks, ["component"])
        .join(count_met(spans, PERSON, "cell", "cellmates"), PERSON)
        .select(PERSON, "network_id", "network_size", "cellmates")
    )


def contact_tracing(
    spark: SparkSession,
    source: Source,
    exposed_on: DateLike | None = None,
    as_of: DateLike | None = None,
    exposed: DataFrame | None = None,
) -> DataFrame:
    """Return each person's earliest possible exposure date, up to and including ``as_of``.

    ``exposed`` holds the people initially exposed on ``exposed_on``. By default, ``exposed_on``
    is a year before ``as_of`` and ``exposed`` is everyone assigned a bed in the week ending on
    ``exposed_on``. Anyone else is exposed on the first day they share a cell with someone who
    was exposed on an earlier day.

    Each iteration expands one hop from the frontier (people whose exposure date was just updated)
    until convergence. It considers only their cells and later dates, and writes only the updates.
    """
    records = open_records(spark, source)
    end_date = records.report_date(as_of)
    start_date = month_end(end_date, -12) if exposed_on is None else to_date(exposed_on)
    if exposed is None:
        exposed = filter_dates(
            records["dio_ofndr_bed"], "strt_dt", start_date - timedelta(6), start_date
        )
    seeds = (
        drop_null_person_ids(exposed)
        .select(PERSON, date_literal(start_date).alias("reached_on"))
        .distinct()
    )
    results_path = temporary_folder(spark).path
    reader = spark.read.schema(seeds.schema).option("recursiveFileLookup", True)
    with Scratch(spark) as scratch:
        # Sort by end date so that scans can skip expired spans as the frontier advances.
        spans = get_cell_spans(records, start_date + ONE_DAY, end_date + ONE_DAY)
        cell_spans, updates = scratch.table(spans.sortWithinPartitions(STOP)), seeds
        for iteration in count():
            updates.write.parquet(f"{results_path}/{iteration}")
            scratch.clear(keep=[cell_spans])
            frontier, visited = reader.parquet(
                f"{results_path}/{iteration}"
            ), reader.parquet(results_path)
            min_frontier_date = frontier.agg(F.min("reached_on")).first()[0]
            if min_frontier_date is None:
                break
            remaining_spans = filter_dates(
                cell_spans, STOP, min_frontier_date + 2 * ONE_DAY
            )
            exposures = _find_first_exposures(scratch, remaining_spans, frontier)
            already_exposed = [
                F.col(PERSON) == F.col("known"),
                F.col("reached_on") >= F.col("before"),
            ]
            updates = exposures.join(
                visited.toDF("known", "before"), already_exposed, "left_anti"
            )
    earliest_exposures = visited.groupBy(PERSON).agg(
        F.min("reached_on").alias("reached_on")
    )
    return earliest_exposures.withColumn(
        "is_source", F.col("reached_on") == date_literal(start_date)
    )


def get_cell_spans(records: Records, since: date | None, until: date) -> DataFrame:
    """Return the contiguous spans each person spent in each cell, clipped to the date range."""
    cells = (
        records["dio_bed"]
        .select(
            BED_ID,
            F.trim("p_house_sctn_name").alias("section"),
            F.trim("cell_id").alias("cell"),
        )
        .filter((F.col("section") != "") & (F.col("cell") != ""))
    )
    assignments = drop_null_person_ids(records["dio_ofndr_bed"])
    spans = covered_spans(
        assignments, "strt_dt", "end_dt", min(until, records.today), since
    )
    return merge_spans(decode(spans, (cells, BED_ID)), [*CELL_KEY, PERSON])


def _find_cellmate_overlaps(cell_spans: DataFrame) -> DataFrame:
    """Return the spans in which two people shared a cell, comparing only spans close in time."""
    left, right = (cell_spans.withColumnRenamed(PERSON, name) for name in PAIR_KEY)
    return intersect_spans(left, right, CELL_KEY, salted=True).filter(
        "person_a < person_b"
    )


def _find_first_exposures(
    scratch: Scratch, cell_spans: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the first date each person shares a cell with a carrier, as ``reached_on``.

    Carrier spans are first merged per cell to avoid a pairwise join, so the work stays linear
    even in a crowded dormitory. Materializing the merged spans gives Spark the size statistics
    it needs to avoid shuffling the other cells.
    """
    contagious_spans = (
        cell_spans.join(carriers, PERSON)
        .withColumn(START, F.greatest(START, F.date_add("reached_on", 1)))
        .filter(F.col(START) < F.col(STOP))
    )
    exposures = intersect_spans(
        cell_spans, scratch.table(merge_spans(contagious_spans, CELL_KEY)), CELL_KEY
    )
    return exposures.groupBy(PERSON).agg(F.min(START).alias("reached_on"))
