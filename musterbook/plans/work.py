"""Jobs, wages, and the association between work and returns to custody."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import date_literal
from musterbook.operators import START, STOP, join_summary, span_days
from musterbook.plans.attributes import current_jobs
from musterbook.plans.history import drop_null_person_ids
from musterbook.plans.movements import get_custody_spells
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import materialize

log = logging.getLogger(__name__)

# The columns a spell and its control must match on, and the output columns for both.
_STRATUM_COLUMNS = ["year", "is_first"]
_CONTROL_COLUMNS = {
    PERSON: "control_num",
    "spell_start": "control_start",
    "days": "control_days",
    "returned": "control_returned",
}


def wage_ceiling(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Aggregate worker count, weekly hours and maximum weekly pay by workplace and job.

    A person's own rate overrides the job's rate. People missing a rate or hours are ``unpriced``.
    """
    weekly_pay = F.coalesce("adhoc_pay_rate", "pay_rate") * F.col("max_hr_wk")
    return (
        current_jobs(spark, source, as_of)
        .groupBy(
            F.trim("wrk_loc_desc").alias("workplace"),
            F.trim("job_title_desc").alias("job"),
        )
        .agg(
            F.count("*").alias("workers"),
            F.count_if(weekly_pay.isNull()).alias("unpriced"),
            F.coalesce(F.sum("max_hr_wk"), F.lit(0)).alias("weekly_hours"),
            F.coalesce(F.sum(weekly_pay), F.lit(0))
            .cast("decimal(28,2)")
            .alias("weekly_pay"),
        )
    )


def work_program_matched_cohort(
    spark: SparkSession, source: Source, horizon_days: int = 365
) -> DataFrame:
    """Match each custody spell with a job start to the most similar control spell without one.

    Only spells that ended more than ``horizon_days`` ago are included, so that ``returned`` (a new
    spell within that horizon) is known. A control must match on end year and first-spell status,
    and is the nearest in duration, within 20%. Ties are broken by lowest person number, then
    earliest start. Controls are matched with replacement. Both return rates are logged.
    """
    spells = materialize(
        _get_observed_spells(open_records(spark, source), horizon_days)
    )
    match_keys = [*_STRATUM_COLUMNS, "days"]
    # One control per duration is enough, so window partition size is bounded by the date range.
    control = F.when(~F.col("has_work"), F.struct(*_CONTROL_COLUMNS))
    controls_by_duration = spells.groupBy(*match_keys).agg(
        F.min(control).alias("control")
    )

    def find_nearest_control(order: Column) -> Column:
        candidate = F.last("control", True).over(
            Window.partitionBy(*_STRATUM_COLUMNS).orderBy(order)
        )
        gap = F.abs(candidate["days"] - F.col("days"))
        return F.when(
            5 * gap <= F.col("days"),
            F.struct(gap.alias("gap"), candidate.alias("control")),
        )

    best_control = F.least(
        find_nearest_control(F.asc("days")), find_nearest_control(F.desc("days"))
    )["control"]
    matches = controls_by_duration.select(*match_keys, best_control.alias("control"))
    pairs = join_summary(spells.filter("has_work"), matches, match_keys).select(
        *_CONTROL_COLUMNS,
        *(
            F.col("control")[field].alias(alias)
            for field, alias in _CONTROL_COLUMNS.items()
        ),
    )
    is_matched = F.col("control_num").isNotNull()
    outcome_stats = pairs.agg(
        F.avg(F.when(is_matched, F.col("returned").cast("int"))),
        F.avg(F.col("control_returned").cast("int")),
        F.count_if(~is_matched),
    ).first()
    log.info(
        "return rate with work: %s; of the controls: %s; without a control: %d",
        *outcome_stats,
    )
    return pairs


def _get_observed_spells(records: Records, horizon_days: int) -> DataFrame:
    """Return spells with a known outcome, with their stratum, ``returned`` and ``has_work``."""
    job_starts = drop_null_person_ids(records["wrk_prog_assign"]).select(
        PERSON,
        F.col("wrk_prog_strt_dt").alias(START),
        F.col("wrk_prog_strt_dt").alias("job"),
    )
    latest_first_window = Window.partitionBy(PERSON).orderBy(F.desc(START))
    days_to_return = F.datediff(F.lag(START).over(latest_first_window), STOP)
    return (
        get_custody_spells(records)
        .unionByName(job_starts.dropna(), allowMissingColumns=True)
        .groupBy(PERSON, START)
        .agg(F.max(STOP).alias(STOP), F.max("job").alias("job"))
        .withColumn("next_job", F.min("job").over(latest_first_window))
        .filter(F.col(STOP).isNotNull())
        .select(
            PERSON,
            F.col(START).alias("spell_start"),
            STOP,
            span_days().alias("days"),
            (days_to_return <= horizon_days).eqNullSafe(True).alias("returned"),
            (F.col("next_job") < F.col(STOP)).eqNullSafe(True).alias("has_work"),
            F.year(STOP).alias("year"),
            F.lead(START).over(latest_first_window).isNull().alias("is_first"),
        )
        .filter(F.date_add(STOP, horizon_days) < date_literal(records.today))
    )
