"""Per-person report attributes other than location.

Unless noted otherwise, each plan covers everyone with relevant records, in custody or not.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import flag_label, join_text, latest_first, month_start
from musterbook.operators import (
    AS_OF,
    START,
    STOP,
    count_cover,
    count_per_key,
    decode,
    filter_dates,
    first_per_key,
    flag_exists,
    for_each_date,
    join_summary,
    join_within,
    latest_with_ties,
    max_per_key,
)
from musterbook.plans.history import (
    count_daily_filings,
    get_active_rows,
    drop_null_person_ids,
)
from musterbook.plans.rosters import (
    PERSON_DATE_KEY,
    get_current_stays_as_of,
    get_held_people,
    get_people_as_of,
)
from musterbook.sources import PERSON, Records, Source, open_records

PAROLE_CALCULATION_ID = "parole_elig_tracking_id"

WRITEUP_COLUMNS = ["writeups", "writeups_month"]

JOB_DETAIL_COLUMNS = [
    "scrn_dt",
    "scrn_dcsn_cd",
    "exit_typ_cd",
    "end_dt",
    "pay_rate",
    "wrk_loc_desc",
    "job_title_desc",
    "updt_usr_id",
    "updt_dt",
    "max_hr_wk",
    "dtl_cmt",
    "adhoc_pay_rate",
]


def release_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest scheduled ``release`` date, even if it is in the past."""
    scheduled = get_scheduled_releases(open_records(spark, source))
    return max_per_key(scheduled, [PERSON], "rlse_dt", "release")


def segregation_status(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return the latest segregation type per person in segregation on ``as_of``, keeping ties.

    Only the episode has to be active; a type that begins after ``as_of`` can be the latest.
    """
    records = open_records(spark, source)
    return get_segregation_as_of(records, [records.report_date(as_of)]).drop(AS_OF)


def bed_assignments(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return section, cell and bed for each assignment active on ``as_of``, keeping duplicates."""
    records = open_records(spark, source)
    return get_beds_as_of(records, [records.report_date(as_of)]).drop(AS_OF)


def parole_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's ``parole_date`` from their latest qualifying calculation."""
    calculations = get_parole_calculations(open_records(spark, source))
    latest_parole_date = F.max_by("parole_date", PAROLE_CALCULATION_ID).alias(
        "parole_date"
    )
    return calculations.groupBy(PERSON).agg(latest_parole_date)


def furlough_dates(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return each person's latest furlough eligibility after ``as_of``, from any classification."""
    records = open_records(spark, source)
    return get_furloughs_as_of(records, [records.report_date(as_of)]).drop(AS_OF)


def custody_levels(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return the distinct titles of each person's classifications active on ``as_of``."""
    records = open_records(spark, source)
    return get_custody_levels_as_of(records, [records.report_date(as_of)]).drop(AS_OF)


def writeup_counts(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Count filings per person in custody since facility arrival, overall and in the report month.

    A filing is counted once for each of the person's roster rows that it matches.
    """
    records = open_records(spark, source)
    dates = [records.report_date(as_of)]
    stays = get_current_stays_as_of(records, dates)
    row_counts = count_per_key(
        get_people_as_of(records, dates, stays), PERSON_DATE_KEY, "rows_per_stay"
    )
    counts = row_counts.join(
        count_writeups_as_of(records, dates, stays), PERSON_DATE_KEY, "left"
    )
    weighted_cols = (
        (F.col(name) * F.col("rows_per_stay")).alias(name) for name in WRITEUP_COLUMNS
    )
    return counts.select(PERSON, *weighted_cols).fillna(0)


def current_jobs(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return each person's most recently started job active on ``as_of``, with workplace and pay.

    For determinism, ties are broken by slot ID and then by the detail columns, in ascending order.
    """
    records = open_records(spark, source)
    jobs = decode(
        get_active_rows(records, "wrk_prog_assign", [records.report_date(as_of)]),
        (records["wrk_assign_slot"], "wrk_slot_id"),
        (records["pos_loc_cd"], "pos_loc_cd"),
        (records["job_title"], "job_title_cd"),
    )
    return first_per_key(
        jobs.select(PERSON, "wrk_slot_id", "wrk_prog_strt_dt", *JOB_DETAIL_COLUMNS),
        [PERSON],
        [latest_first("wrk_prog_strt_dt"), "wrk_slot_id", *JOB_DETAIL_COLUMNS],
    )


def employment_flags(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return a Yes/No ``employed`` flag for each person in custody on ``as_of``."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    flagged = flag_exists(
        get_held_people(records, report_date),
        get_jobs_as_of(records, [report_date]),
        [PERSON],
        "employed",
    )
    return flagged.withColumn("employed", flag_label(F.col("employed")))


def get_scheduled_releases(records: Records) -> DataFrame:
    """Return pending releases; ``rlse_tm`` is null until a release is carried out."""
    return (
        drop_null_person_ids(records["prsn_rlse"])
        .filter(F.col("rlse_tm").isNull())
        .drop("rlse_tm")
    )


def get_segregation_types(records: Records) -> DataFrame:
    """Return segregation type records with the trimmed description as ``ad_seg``."""
    type_lookup = records["ad_seg_typ_cd"].select(
        "ad_seg_typ_cd", F.trim("ad_seg_typ_desc").alias("ad_seg")
    )
    return decode(records["ad_seg_typ"], (type_lookup, "ad_seg_typ_cd"))


def get_segregation_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the ``segregation_status`` rows for each date."""
    episodes = get_active_rows(records, "ad_seg", dates).select(
        *PERSON_DATE_KEY, "ad_seg_id"
    )
    types = max_per_key(
        get_segregation_types(records), ["ad_seg_id", "ad_seg"], "begin_dt", "since"
    )
    episode_types = episodes.join(types, "ad_seg_id")
    latest_by_type = max_per_key(
        episode_types, [*PERSON_DATE_KEY, "ad_seg"], "since", "since"
    )
    return latest_with_ties(latest_by_type, PERSON_DATE_KEY, "since").drop("since")


def get_bed_names(records: Records) -> DataFrame:
    """Concatenate the section, cell and bed name of each ``bed_id`` into ``bed_assign``."""
    name_parts = [F.trim(name) for name in ("p_house_sctn_name", "cell_id", "bed_name")]
    return records["dio_bed"].select(
        "bed_id", join_text(name_parts, " ", "NA").alias("bed_assign")
    )


def get_beds_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the ``bed_assignments`` rows for each date."""
    assignments = get_active_rows(records, "dio_ofndr_bed", dates).join(
        get_bed_names(records), "bed_id"
    )
    return assignments.select(*PERSON_DATE_KEY, "bed_assign")


def is_qualifying_parole_date() -> Column:
    """Return whether a date qualifies its calculation: it has type D and is still active."""
    status = F.col("parole_elig_date_stat_cd")
    return (F.col("parole_elig_date_type_cd") == "D") & (
        status.isNull() | (status == "O")
    )


def get_parole_calculations(records: Records) -> DataFrame:
    """Return qualifying parole calculations, each with its latest date of any type or status."""
    qualifying = (
        records["parole_eligibility_dates"]
        .groupBy(PAROLE_CALCULATION_ID)
        .agg(
            F.max("parole_elig_date").alias("parole_date"),
            F.bool_or(is_qualifying_parole_date()).alias("qualifies"),
        )
        .filter("qualifies")
    )
    calculations = drop_null_person_ids(records["parole_eligibility_tracking"])
    return join_summary(calculations, qualifying, [PAROLE_CALCULATION_ID]).drop(
        "qualifies"
    )


def get_furloughs_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the ``furlough_dates`` rows for each date."""
    upcoming = filter_dates(
        records["ofndr_clfn"], "furlgh_elgb_dt", min(dates), inclusive="neither"
    )
    latest = max_per_key(
        drop_null_person_ids(upcoming), [PERSON], "furlgh_elgb_dt", "furlough_date"
    )
    return for_each_date(latest, dates).filter(F.col("furlough_date") > F.col(AS_OF))


def get_custody_titles(records: Records) -> DataFrame:
    """Return a lookup from ``base_cstdy_lvl_cd`` to its trimmed ``custody_level`` title."""
    return records["clfn_cstdy_lvl_cd"].select(
        F.col("clfn_cstdy_lvl_cd").alias("base_cstdy_lvl_cd"),
        F.trim("clfn_cstdy_title").alias("custody_level"),
    )


def get_custody_levels_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the ``custody_levels`` rows for each date."""
    classifications = get_active_rows(records, "ofndr_clfn", dates)
    with_titles = decode(
        classifications, (get_custody_titles(records), "base_cstdy_lvl_cd")
    )
    return with_titles.select(*PERSON_DATE_KEY, "custody_level").distinct()


def get_jobs_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the job assignments active on each date, filtered by ``join_job_details``."""
    return join_job_details(records, get_active_rows(records, "wrk_prog_assign", dates))


def join_job_details(records: Records, assignments: DataFrame) -> DataFrame:
    """Semi-join assignments to keep those with a matching slot, workplace and job title."""
    valid_slots = (
        records["wrk_assign_slot"]
        .join(records["pos_loc_cd"], "pos_loc_cd", "left_semi")
        .join(records["job_title"], "job_title_cd", "left_semi")
    )
    return assignments.join(valid_slots, "wrk_slot_id", "left_semi")


def count_writeups_as_of(
    records: Records,
    dates: Sequence[date],
    current_stays: DataFrame,
    per_stay: bool = True,
) -> DataFrame:
    """Count filings from a person's arrival through each date, overall and in that date's month.

    With ``per_stay``, a filing is counted once for every current stay that had begun by its date.
    To avoid a many-to-many join of stays and filings, the timeline is split into disjoint segments
    with a count of the stays begun so far, and each filing date joins to a single segment.
    """
    stay_spans = current_stays.withColumns(
        {START: F.col("assgn_dt"), STOP: F.date_add(AS_OF, 1)}
    )
    segments = count_cover(stay_spans, PERSON_DATE_KEY, begun=F.lit(True))
    filings = count_daily_filings(
        filter_dates(records["dcpln_case"], "filing_dt", last=max(dates))
    )
    weight = F.col("filings") * F.col("begun") if per_stay else F.col("filings")
    in_report_month = F.col("filing_dt") >= month_start(AS_OF)
    return (
        join_within(filings, segments, [PERSON], "filing_dt")
        .groupBy(*PERSON_DATE_KEY)
        .agg(
            F.sum(weight).alias("writeups"),
            F.sum(F.when(in_report_month, weight)).alias("writeups_month"),
        )
    )
