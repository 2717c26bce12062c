"""Custody population counts by facility, by demographic group and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import ONE_DAY, DateLike, month_end, to_date
from musterbook.functions import (
    band,
    date_literal,
    days_between,
    first_that_applies,
    latest_first,
    month_start,
)
from musterbook.operators import (
    AS_OF,
    START,
    STOP,
    count_cover,
    covered_spans,
    decode,
    enrich,
    filter_dates,
    flag_exists,
    max_per_key,
    merge_spans,
    span_covers,
    span_days,
    span_edges,
    split_by_period,
)
from musterbook.plans.attributes import (
    get_jobs_as_of,
    parole_dates,
    release_dates,
    get_segregation_as_of,
)
from musterbook.plans.codes import LEGAL_STATUS, STANDARD_LABELS
from musterbook.plans.history import (
    LOCATION,
    facilities,
    drop_null_person_ids,
    get_person_spans,
    get_stay_spans,
)
from musterbook.plans.rosters import filter_reportable, get_residents_as_of
from musterbook.session import estimate_partition_count
from musterbook.sources import HISTORY_START, PERSON, Records, Source, open_records

STATUS_COLUMNS = {
    "sentenced": "Sentenced",
    "unsentenced": "Unsentenced",
    "federal": "Federal Inmate",
    "non_criminal": "Non-Criminal",
}

TRAILING_DAYS = 30

RELEASE_EDGES = [0, 31, 91, 366]
RELEASE_HORIZONS = ["overdue", "0-30", "31-90", "91-365", "later"]


def population_by_facility(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count people per facility and legal status on ``as_of``, with a system-wide total row.

    A person with conflicting records appears under each facility and status, but once per count.
    """
    records = open_records(spark, source)
    residents = get_residents_as_of(records, [records.report_date(as_of)])
    rollup_input = residents.withColumn("is_total", F.explode(F.lit([False, True])))
    facility = F.when(~F.col("is_total"), F.col("facility")).alias("facility")
    status_flags = rollup_input.groupBy("is_total", facility, PERSON).agg(
        *(
            F.bool_or(F.col("lgl_stat_cd") == label).alias(name)
            for name, label in STATUS_COLUMNS.items()
        )
    )
    total_placeholder = spark.range(1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    return (
        status_flags.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("is_total", "facility")
        .agg(
            F.count(PERSON).alias("people"),
            *(F.count_if(name).alias(name) for name in STATUS_COLUMNS),
        )
    )


def demographic_breakdown(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count people in custody by sex, race group and age band, with subtotals labelled ``All``."""
    records = open_records(spark, source)
    group_cols = ["sex", "race_type", "age_group"]
    cube_counts = (
        get_residents_as_of(records, [records.report_date(as_of)])
        .cube(*group_cols)
        .agg(F.count_distinct(PERSON).alias("people"))
        .fillna("All")
    )
    # The fixed label sets limit the cube to a few hundred cells; the largest is the grand total.
    cells_with_total = cube_counts.agg(
        F.collect_list(F.struct("*")).alias("cells"), F.max("people").alias("total")
    )
    return cells_with_total.select(F.inline("cells"), "total").select(
        *group_cols, "people", (F.col("people") / F.col("total")).alias("share")
    )


def month_end_population(
    spark: SparkSession,
    source: Source,
    first_month: DateLike = HISTORY_START,
    last_month: DateLike | None = None,
) -> DataFrame:
    """Compute the report's head count by facility and legal status at each month end before today.

    To avoid building a roster per month, each person's spans are merged within a facility and
    status, and the head count is computed as a running total over span starts and stops.
    """
    records = open_records(spark, source)
    since = month_end(to_date(first_month))
    until = min(month_end(records.report_date(last_month)) + ONE_DAY, records.today)
    facility_labels = facilities(records).select(
        LOCATION, STANDARD_LABELS.facility(F.col("body_loc_desc")).alias("facility")
    )
    stays = decode(
        drop_null_person_ids(records["ofndr_loc_hist"]), (facility_labels, LOCATION)
    )
    spans = covered_spans(stays, "assgn_dt", "end_dt", until, since)
    status_spans = _split_by_legal_status(
        records, spans.filter(span_covers(F.last_day(START))), "facility"
    )
    # After truncating its bounds to months, a span covers exactly the months whose end it included.
    truncated_spans = filter_reportable(records, status_spans).withColumns(
        {START: month_start(START), STOP: month_start(STOP)}
    )
    group_cols = ["facility", "legal_status"]
    counts = count_cover(
        truncated_spans.filter(F.col(START) < F.col(STOP)),
        group_cols,
        people=F.lit(True),
    )
    monthly_counts = split_by_period(
        counts.filter(F.col("people") > 0), "month", "month"
    )
    return monthly_counts.select(
        F.last_day("month").alias(AS_OF), *group_cols, "people"
    )


def daily_population(
    spark: SparkSession, source: Source, first_day: DateLike = HISTORY_START
) -> DataFrame:
    """Compute each facility's daily head count before today, with a 30-day rolling mean and peak."""
    records = open_records(spark, source)
    since = to_date(first_day)
    if since >= records.today:
        raise ValueError(
            f"the first day, {since}, must lie before today, {records.today}"
        )
    merged_stays = merge_spans(get_stay_spans(records, since), [PERSON, LOCATION])
    days = F.sequence(date_literal(since), date_literal(records.today - ONE_DAY))
    date_spine = (
        facilities(records)
        .select(LOCATION)
        .distinct()
        .select(LOCATION, F.explode(days).alias("day"), F.lit(0).alias("step"))
    )
    facility_window = Window.partitionBy(LOCATION).orderBy("day")
    trailing_window = facility_window.rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    return (
        span_edges(merged_stays, [LOCATION])
        .filter(F.col("day") < date_literal(records.today))
        .union(date_spine)
        .groupBy(LOCATION, "day")
        .agg(F.sum("step").alias("change"))
        .select(LOCATION, "day", F.sum("change").over(facility_window).alias("people"))
        .withColumns(
            {
                "average_30d": F.avg("people").over(trailing_window),
                "peak_30d": F.max("people").over(trailing_window),
            }
        )
    )


def bed_days_by_legal_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count bed days and people per facility, month and legal status, for budgets and billing."""
    records = open_records(spark, source)
    spans = _split_by_legal_status(records, get_stay_spans(records), LOCATION)
    return (
        split_by_period(spans, "month", "month")
        .groupBy(PERSON, "year", LOCATION, "month", "legal_status")
        .agg(F.sum(span_days()).alias("bed_days"))
        .groupBy(LOCATION, "month", "legal_status")
        .agg(F.sum("bed_days").alias("bed_days"), F.count("*").alias("people"))
    )


def roster_changes(
    spark: SparkSession,
    source: Source,
    as_of: DateLike | None = None,
    since: DateLike | None = None,
) -> DataFrame:
    """Report who arrived, left, moved or stayed between two rosters, by default a month apart."""
    records = open_records(spark, source)
    new_date = records.report_date(as_of)
    old_date = month_end(new_date, -1) if since is None else to_date(since)
    recency_key = F.struct(latest_first("last_arrival"), "facility")
    snapshots = (
        get_residents_as_of(records, [old_date, new_date])
        .groupBy(PERSON)
        .agg(
            F.min(F.when(F.col(AS_OF) == date_literal(old_date), recency_key)).alias(
                "old"
            ),
            F.min(F.when(F.col(AS_OF) == date_literal(new_date), recency_key)).alias(
                "new"
            ),
        )
    )
    old_facility = F.col("old.facility")
    new_facility = F.col("new.facility")
    change_type = first_that_applies(
        {
            "arrived": F.col("old").isNull(),
            "left": F.col("new").isNull(),
            "stayed": old_facility.eqNullSafe(new_facility),
        },
        default="moved",
    )
    return snapshots.select(
        PERSON,
        old_facility.alias("old_facility"),
        new_facility.alias("new_facility"),
        change_type.alias("change"),
    )


def outcomes_by_race(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Compute rates of segregation, current-stay disciplinary filings and employment by race group."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    people = (
        get_residents_as_of(records, [report_date])
        .groupBy(PERSON, "race_type")
        .agg(F.min("first_arrival").alias("arrived"))
    )
    filings = filter_dates(records["dcpln_case"], "filing_dt", last=report_date)
    people = enrich(
        people, [max_per_key(filings, [PERSON], "filing_dt", "last_filing")], [PERSON]
    )
    people = people.withColumn("written_up", F.col("last_filing") >= F.col("arrived"))
    people = flag_exists(
        people, get_segregation_as_of(records, [report_date]), [PERSON], "segregated"
    )
    people = flag_exists(
        people, get_jobs_as_of(records, [report_date]), [PERSON], "employed"
    )
    outcome_cols = ["segregated", "written_up", "employed"]
    return (
        people.groupBy("race_type")
        .agg(
            F.count("*").alias("people"),
            *(F.count_if(name).alias(name) for name in outcome_cols),
        )
        .withColumns(
            {f"{name}_rate": F.col(name) / F.col("people") for name in outcome_cols}
        )
    )


def release_outlook(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count people, and those eligible for parole, by facility and time remaining until release."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    residents = (
        get_residents_as_of(records, [report_date])
        .select(PERSON, "facility")
        .distinct()
    )
    enriched = enrich(
        residents,
        [release_dates(spark, records), parole_dates(spark, records)],
        [PERSON],
    )
    days_to_release = days_between(date_literal(report_date), "release")
    return enriched.groupBy(
        "facility",
        band(
            days_to_release, RELEASE_EDGES, RELEASE_HORIZONS, null_label="no_date"
        ).alias("horizon"),
    ).agg(
        F.count("*").alias("people"),
        F.count_if(F.col("parole_date") <= date_literal(report_date)).alias(
            "parole_eligible"
        ),
    )


def _split_by_legal_status(
    records: Records, spans: DataFrame, location_col: str
) -> DataFrame:
    """Split each person's spans per ``location_col`` by ``legal_status``.

    The resulting spans don't overlap within a person, location and status. A day with multiple
    statuses appears under each, and a day with none under the default label.

    Both join inputs are split by year and merged within each year. This bounds the rows per join
    key by the days in a year, spreads skewed person IDs across tasks, and co-partitions the inputs.
    Each side is shuffled once, before its rows are exploded or hashed, and a longer history
    produces more tasks instead of larger ones.
    """
    num_partitions = estimate_partition_count(
        records["ofndr_loc_hist"], records["ofndr_lgl_stat"]
    )
    statuses = _build_status_timelines(records, num_partitions).toDF(
        "holder", "status_year", "status_start", "status_stop", "labels"
    )
    overlap_condition = [
        F.col(PERSON) == F.col("holder"),
        F.col("year") == F.col("status_year"),
        F.col(START) < F.col("status_stop"),
        F.col("status_start") < F.col(STOP),
    ]
    yearly_spans = split_by_period(spans, "year", "year").repartition(
        num_partitions, PERSON, "year"
    )
    return (
        merge_spans(yearly_spans, [PERSON, "year", location_col])
        .join(statuses, overlap_condition, "left")
        .select(
            PERSON,
            "year",
            location_col,
            F.greatest(START, "status_start").alias(START),
            F.least(STOP, "status_stop").alias(STOP),
            F.explode_outer("labels").alias("legal_status"),
        )
        .fillna({"legal_status": LEGAL_STATUS.default})
    )


def _build_status_timelines(records: Records, num_partitions: int) -> DataFrame:
    """Split each year in which a person has a status into spans listing the active status labels."""
    statuses = split_by_period(
        get_person_spans(records, "ofndr_lgl_stat"), "year", "year"
    )
    statuses = statuses.repartition(num_partitions, PERSON, "year")
    status_span = F.struct(
        START, STOP, LEGAL_STATUS.label(F.col("lgl_stat_cd")).alias("label")
    )
    full_year_span = F.struct(
        F.col("year").alias(START),
        F.add_months("year", 12).alias(STOP),
        F.lit(None).alias("label"),
    )
    labels_by_col = {f"has_{name}": label for name, label in STATUS_COLUMNS.items()}
    segments = count_cover(
        statuses.select(PERSON, "year", F.inline(F.array(status_span, full_year_span))),
        [PERSON, "year"],
        **{
            count_col: F.col("label") == label
            for count_col, label in labels_by_col.items()
        },
    )
    active_labels = [
        F.array_repeat(F.lit(label), F.sign(count_col).cast("int"))
        for count_col, label in labels_by_col.items()
    ]
    return segments.select(PERSON, "year", START, STOP, F.concat(*active_labels))
