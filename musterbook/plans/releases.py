"""Reconciliation of completed releases against the location history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import ONE_DAY
from musterbook.functions import days_between, first_that_applies
from musterbook.operators import START, STOP, filter_dates
from musterbook.plans.history import LOCATION, drop_null_person_ids
from musterbook.plans.movements import is_ongoing, get_custody_spells
from musterbook.sources import PERSON, Source, open_records


def release_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per person and day with a custody spell end, a completed release, or both.

    ``status`` is ``matched`` if both occurred and ``no_release_record`` for a spell end only. An
    unmatched release is ``still_held`` if it falls within a spell, with ``days_held_after`` giving
    the remaining days, and ``not_held`` otherwise. ``next_loc_cd`` is the lowest location code to
    which the person was assigned on that day.
    """
    records = open_records(spark, source)
    completed_releases = drop_null_person_ids(records["prsn_rlse"]).filter(
        F.col("rlse_tm").isNotNull()
    )
    release_events = filter_dates(
        completed_releases, "rlse_dt", last=records.today - ONE_DAY
    ).select(PERSON, F.col("rlse_dt").alias("day"), F.lit(True).alias("released"))
    spell_boundaries = get_custody_spells(records).withColumn(
        "day", F.explode(F.array(START, STOP))
    )
    is_discharge = (F.col("day") == F.col(STOP)) & ~is_ongoing(records)
    daily_events = (
        spell_boundaries.withColumn("discharged", is_discharge)
        .unionByName(release_events, allowMissingColumns=True)
        .groupBy(PERSON, "day")
        .agg(*(F.max(name).alias(name) for name in (STOP, "discharged", "released")))
        .withColumn(
            "held_until", F.max(STOP).over(Window.partitionBy(PERSON).orderBy("day"))
        )
        .filter("discharged OR released")
    )
    assignments = (
        records["ofndr_loc_hist"]
        .groupBy(PERSON, F.col("assgn_dt").alias("day"))
        .agg(F.min(LOCATION).alias("next_loc_cd"))
    )
    is_still_held = F.col("day") < F.col("held_until")
    status_conditions = {
        "matched": F.col("discharged") & F.col("released"),
        "no_release_record": F.col("discharged"),
        "still_held": is_still_held,
    }
    return daily_events.join(assignments, [PERSON, "day"], "left").select(
        PERSON,
        "day",
        first_that_applies(status_conditions, default="not_held").alias("status"),
        F.when(is_still_held, days_between("day", "held_until")).alias(
            "days_held_after"
        ),
        "next_loc_cd",
    )
