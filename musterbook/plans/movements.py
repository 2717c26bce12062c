"""Admission, transfer, discharge and length-of-stay metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike, to_date
from musterbook.functions import band, date_literal, days_between, month_start, year_of
from musterbook.operators import (
    RUN,
    START,
    STOP,
    count_per_key,
    mark_runs,
    merge_spans,
    overlay_histories,
    span_covers,
    span_days,
    summarize_runs,
)
from musterbook.plans.codes import LEGAL_STATUS
from musterbook.plans.history import (
    LOCATION,
    get_person_spans,
    get_stay_spans,
    get_stays,
)
from musterbook.plans.rosters import get_residents_as_of
from musterbook.sources import HISTORY_START, PERSON, Records, Source, open_records

TIME_HELD_EDGES = [30, 90, 365]
TIME_HELD_BANDS = ["0-29", "30-89", "90-364", "365+"]

RETURN_HORIZONS = (365, 730, 1095)


def custody_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's continuous custody spells; only a day outside all facilities ends one."""
    records = open_records(spark, source)
    # Encode locations as a bitmap, 64 codes per word, so a day's stays aggregate to a few rows.
    encoded_stays = get_stay_spans(records).selectExpr(
        "*",
        f"shiftright({LOCATION}, 6) AS word",
        f"shiftleft(1L, int({LOCATION} & 63)) AS bits",
    )
    bitmap_agg = F.bit_or("bits").alias("bits")
    run_bitmaps = (
        mark_runs(encoded_stays, [PERSON], detail=["word"], carried=[bitmap_agg])
        .groupBy(PERSON, RUN, "word")
        .agg(F.max(STOP).alias(STOP), bitmap_agg)
    )
    return summarize_runs(
        run_bitmaps, [PERSON], F.sum(F.bit_count("bits")).alias("locations")
    ).select(
        PERSON,
        F.col(START).alias("spell_start"),
        F.col(STOP).alias("spell_end"),
        span_days().alias("days"),
        is_ongoing(records).alias("ongoing"),
        "locations",
    )


def unsentenced_time_held(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Compute how long each unsentenced person has been in continuous custody on ``as_of``."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    unsentenced = (
        get_residents_as_of(records, [report_date])
        .groupBy(PERSON)
        .agg(
            F.bool_and(F.col("lgl_stat_cd") == LEGAL_STATUS.default).alias(
                "unsentenced"
            ),
            F.bool_and(F.col("raw.lgl_stat_cd").isNull()).alias("status_missing"),
        )
        .filter("unsentenced")
    )
    active_spells = get_custody_spells(records).filter(
        span_covers(date_literal(report_date))
    )
    days_held = days_between(START, date_literal(report_date))
    return unsentenced.join(active_spells, PERSON).select(
        PERSON,
        F.col(START).alias("held_since"),
        days_held.alias("days_held"),
        band(days_held, TIME_HELD_EDGES, TIME_HELD_BANDS).alias("band"),
        "status_missing",
    )


def admissions_and_discharges(
    spark: SparkSession,
    source: Source,
    first_month: DateLike = HISTORY_START,
    last_month: DateLike | None = None,
) -> DataFrame:
    """Compute the system-wide opening count, admissions, discharges and closing count per month.

    The four are computed independently, so reconciling them is a meaningful check. The last month
    may be the current, partial month. Ongoing spells do not count as discharges.
    """
    records = open_records(spark, source)
    if records.report_date(last_month).replace(day=1) > records.today:
        raise ValueError(f"the month of {last_month} hasn't begun on {records.today}")
    start_month = date_literal(to_date(first_month).replace(day=1))
    end_month = date_literal(records.report_date(last_month).replace(day=1))
    one_month = F.expr("INTERVAL 1 MONTH")
    is_first = F.lag(START).over(Window.partitionBy(PERSON).orderBy(START)).isNull()
    month_cols = [
        month_start(START).alias("admitted"),
        month_start(STOP).alias("ended"),
    ]
    cohorts = count_per_key(
        get_custody_spells(records).withColumn("is_first", is_first),
        [*month_cols, "is_first", is_ongoing(records).alias("ongoing")],
        "spells",
    )
    month = F.col("month")
    admitted = F.col("admitted")
    ended = F.col("ended")
    metric_conditions = {
        "opening": admitted < month,
        "admissions": admitted == month,
        "first_admissions": (admitted == month) & F.col("is_first"),
        "discharges": (ended == month) & ~F.col("ongoing"),
        "closing": (ended > month) | F.col("ongoing"),
    }
    month_spine = spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(start_month, end_month, one_month)).alias("month")
    )
    return (
        cohorts.withColumn("month", F.explode(F.sequence(admitted, ended, one_month)))
        .filter(month.between(start_month, end_month))
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(
                F.sum(F.when(cond, F.col("spells"))).alias(name)
                for name, cond in metric_conditions.items()
            )
        )
        .fillna(0)
    )


def transfer_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count direct transfers per origin and destination, with each pair's share of the origin total.

    With a person's records ordered by start, end and location code, a transfer is a record that
    ends on the day the next one starts at a different location.
    """
    records = open_records(spark, source)
    location_history = records["ofndr_loc_hist"].dropna(
        subset=[PERSON, LOCATION, "assgn_dt"]
    )
    start, end = F.col("assgn_dt"), F.col("end_dt")
    sort_key = F.struct(end.isNull(), end, F.col(LOCATION))
    # Among records with the same start date, only zero-length ones can transfer to the next.
    # Reversed (end < start) and longer records are each aggregated to their first and last.
    record_groups = location_history.groupBy(
        PERSON,
        start,
        (end < start).eqNullSafe(True).alias("reversed"),
        F.when(end == start, F.col(LOCATION)).alias("passed_through"),
    ).agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    person_window = Window.partitionBy(PERSON).orderBy(start, "first")
    transfers = record_groups.select(
        PERSON,
        F.col("last")[LOCATION].alias("from_loc_cd"),
        F.lead(F.col("first")[LOCATION]).over(person_window).alias("to_loc_cd"),
        (F.col("last.end_dt") == F.lead(start).over(person_window)).alias("direct"),
    ).filter(F.col("direct") & (F.col("from_loc_cd") != F.col("to_loc_cd")))
    origin_total = F.sum("transfers").over(Window.partitionBy("from_loc_cd"))
    return (
        transfers.groupBy("from_loc_cd", "to_loc_cd")
        .agg(F.count("*").alias("transfers"), F.count_distinct(PERSON).alias("people"))
        .withColumn("share", F.col("transfers") / origin_total)
    )


def length_of_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact length-of-stay statistics for completed stays, per facility and end year.

    Percentiles are computed from a histogram of stay lengths, bounded in size by the date range.
    """
    group_cols = [LOCATION, year_of("end_dt").alias("end_year")]
    histogram = count_per_key(
        completed_stays(open_records(spark, source)), [*group_cols, "days"], "n"
    )
    percentiles = F.percentile("days", [0.5, 0.9], F.col("n"))
    return histogram.groupBy(LOCATION, "end_year").agg(
        F.sum("n").alias("stays"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def return_to_custody_rates(
    spark: SparkSession, source: Source, horizons: Sequence[int] = RETURN_HORIZONS
) -> DataFrame:
    """Compute the share of each year's discharges followed by a return within each horizon (days).

    A discharge counts toward a horizon only once that horizon has fully elapsed.
    """
    records = open_records(spark, source)
    next_start = F.lead(START).over(Window.partitionBy(PERSON).orderBy(START))
    horizon = F.col("horizon_days")
    return (
        get_custody_spells(records)
        .withColumn("days_free", days_between(STOP, next_start))
        .withColumn(
            "horizon_days", F.explode(F.lit(sorted(set(horizons))).cast("array<long>"))
        )
        .filter(days_between(STOP, date_literal(records.today)) > horizon)
        .groupBy(year_of(STOP).alias("discharge_year"), horizon)
        .agg(
            F.count("*").alias("discharges"),
            F.count_if(F.col("days_free") <= horizon).alias("returned"),
        )
        .withColumn("return_rate", F.col("returned") / F.col("discharges"))
    )


def time_to_discharge_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days in custody for each admission year."""
    records = open_records(spark, source)
    duration_counts = (
        get_custody_spells(records)
        .groupBy(year_of(START).alias("admission_year"), span_days().alias("days"))
        .agg(
            F.count("*").alias("spells"),
            F.count_if(~is_ongoing(records)).alias("discharged"),
        )
    )
    cohort_window = Window.partitionBy("admission_year")
    survival_factor = 1 - F.col("discharged") / F.col("at_risk")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(cohort_window.orderBy(F.desc("days")))
        )
        .filter(F.col("discharged") > 0)
        .withColumn(
            "still_held", F.product(survival_factor).over(cohort_window.orderBy("days"))
        )
        .select("admission_year", "days", "at_risk", "discharged", "still_held")
    )


def person_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build each person's in-custody timeline of location, legal status and custody level.

    Where records overlap, the one with the latest start takes precedence. Once it ends, an older
    record that is still active applies again.
    """
    records = open_records(spark, source)
    histories = {
        LOCATION: get_stay_spans(records),
        "lgl_stat_cd": get_person_spans(records, "ofndr_lgl_stat"),
        "base_cstdy_lvl_cd": get_person_spans(records, "ofndr_clfn"),
    }
    timeline = overlay_histories(
        PERSON, histories, (HISTORY_START, records.today), by_value=True
    )
    return timeline.select(
        PERSON,
        F.col(START).alias("valid_from"),
        F.col(STOP).alias("valid_to"),
        *histories,
    )


def get_custody_spells(records: Records) -> DataFrame:
    """Merge each person's stays into one span per continuous custody spell."""
    return merge_spans(get_stay_spans(records), [PERSON])


def is_ongoing(records: Records) -> Column:
    """Return a boolean column that is true for spans extending to today."""
    return F.col(STOP) == date_literal(records.today)


def completed_stays(records: Records) -> DataFrame:
    """Return deduplicated stays that ended by today, with their length in ``days`` (possibly 0)."""
    is_completed = F.col("end_dt").between(
        F.col("assgn_dt"), date_literal(records.today)
    )
    completed_stays = get_stays(records).filter(is_completed).distinct()
    return completed_stays.withColumn("days", days_between("assgn_dt", "end_dt"))
