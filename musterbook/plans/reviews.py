"""Furlough, parole and classification decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import date_literal, days_between, first_that_applies
from musterbook.operators import (
    decode,
    join_active_at,
    join_summary,
    latest_version_rows,
    max_per_key,
    number_rows,
)
from musterbook.plans.attributes import (
    PAROLE_CALCULATION_ID,
    get_custody_titles,
    furlough_dates,
    is_qualifying_parole_date,
    get_parole_calculations,
)
from musterbook.plans.history import drop_null_person_ids
from musterbook.plans.rosters import get_held_people
from musterbook.sources import INTERVAL_TABLES, PERSON, Source, open_records


def furlough_worklist(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Rank all held people with an upcoming furlough date in one worklist, earliest date first."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    eligible_people = furlough_dates(spark, records, report_date).join(
        get_held_people(records, report_date), PERSON
    )
    worklist = number_rows(eligible_people, ["furlough_date", PERSON], "position")
    days_ahead = days_between(date_literal(report_date), "furlough_date").alias(
        "days_ahead"
    )
    return worklist.select("position", PERSON, "furlough_date", days_ahead)


def parole_date_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how many days each qualifying recalculation moved a person's parole eligibility date.

    The number of calculations per person is unbounded, so this avoids a window partitioned by
    person. Instead, rows are numbered globally and self-joined to find the previous row.
    """
    calculations = get_parole_calculations(open_records(spark, source)).distinct()
    numbered_rows = number_rows(
        calculations, [PERSON, PAROLE_CALCULATION_ID], "position"
    )
    position = F.col("position")
    previous_dates = numbered_rows.select(
        PERSON,
        (position + 1).alias("position"),
        F.col("parole_date").alias("previous_date"),
    )
    position_bounds = numbered_rows.groupBy(PERSON).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    revisions = numbered_rows.join(previous_dates, [PERSON, "position"], "left")
    return join_summary(revisions, position_bounds, [PERSON]).select(
        PERSON,
        PAROLE_CALCULATION_ID,
        (position - F.col("first") + 1).alias("revision"),
        "parole_date",
        days_between("previous_date", "parole_date").alias("shift_days"),
        (position == F.col("last")).alias("is_current"),
    )


def custody_level_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, share and mean elapsed days of each custody level transition."""
    records = open_records(spark, source)
    classifications = drop_null_person_ids(records["ofndr_clfn"]).filter(
        F.col("effective_date").isNotNull()
    )
    reviews = (
        decode(
            classifications, (get_custody_titles(records).dropna(), "base_cstdy_lvl_cd")
        )
        .groupBy(PERSON, "effective_date")
        .agg(F.min("custody_level").alias("from_level"))
    )
    person_window = Window.partitionBy(PERSON).orderBy("effective_date")
    transitions = reviews.select(
        "from_level",
        F.lead("from_level").over(person_window).alias("to_level"),
        days_between(
            "effective_date", F.lead("effective_date").over(person_window)
        ).alias("days"),
    )
    totals = (
        transitions.dropna(subset="to_level")
        .groupBy("from_level", "to_level")
        .agg(F.count("*").alias("transitions"), F.sum("days").alias("days"))
    )
    transition_count = F.col("transitions")
    return totals.select(
        "from_level",
        "to_level",
        transition_count,
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_level"))
        ).alias("share"),
        (F.col("days") / transition_count).alias("mean_days"),
    )


def parole_dates_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest date per type and status in each person's current parole calculation.

    The report shows only the latest of these dates, even if it is withdrawn or its type differs
    from the one that qualifies the calculation (``qualifies``).
    """
    records = open_records(spark, source)
    type_status_keys = ["parole_elig_date_type_cd", "parole_elig_date_stat_cd"]
    latest_dates = max_per_key(
        records["parole_eligibility_dates"],
        [PAROLE_CALCULATION_ID, *type_status_keys],
        "parole_elig_date",
        "latest_date",
    ).withColumn("qualifies", is_qualifying_parole_date().eqNullSafe(True))
    calculations = drop_null_person_ids(
        records["parole_eligibility_tracking"]
    ).distinct()
    calculation_dates = calculations.join(latest_dates, PAROLE_CALCULATION_ID)
    current_dates = latest_version_rows(
        calculation_dates, [PERSON], PAROLE_CALCULATION_ID, F.col("qualifies")
    )
    return current_dates.select(PERSON, *latest_dates.columns)


def overdue_classifications(
    spark: SparkSession,
    source: Source,
    as_of: DateLike | None = None,
    valid_days: int = 365,
) -> DataFrame:
    """Find held people whose latest active classification is missing or over ``valid_days`` old."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    held_people = get_held_people(records, report_date)
    _, start_col, end_col = INTERVAL_TABLES["ofndr_clfn"]
    periods = records["ofndr_clfn"].select(PERSON, start_col, end_col).distinct()
    classifications = join_active_at(
        held_people, periods, [PERSON], start_col, end_col, report_date, records.today
    )
    days_old = days_between("classified_on", date_literal(report_date))
    reason = first_that_applies(
        {"missing": days_old.isNull(), "outdated": days_old > valid_days}
    )
    return (
        max_per_key(classifications, [PERSON], start_col, "classified_on")
        .withColumns({"days_old": days_old, "reason": reason})
        .dropna(subset="reason")
    )
