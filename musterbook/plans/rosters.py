"""Point-in-time rosters of the people held in each facility.

Functions ending in ``_as_of`` take a list of dates and return an ``as_of`` column, so any number
of dates can be processed in a single pass over the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import age_years, period_label
from musterbook.operators import (
    AS_OF,
    active_at,
    count_per_key,
    decode,
    join_salted,
    join_summary,
    pick_preferred,
    restrict_to,
)
from musterbook.plans.codes import STANDARD_LABELS, Labels, age_group
from musterbook.plans.history import (
    LOCATION,
    facilities,
    get_active_rows,
    drop_null_person_ids,
    get_stays,
)
from musterbook.sources import PERSON, Records, Source, open_records

PERSON_DATE_KEY = [AS_OF, PERSON]

PREFERRED_BIRTH_DATE_TYPE = "D"

ROSTER_COLUMNS = [
    PERSON,
    "body_loc_desc",
    "race_cd",
    "sex",
    "lgl_stat_cd",
    "dob",
    "assgn_dt",
]
LABELLED_COLUMNS = [*ROSTER_COLUMNS, "age", "age_group", "race_type", "date"]


def birth_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return one birth date per person, selected across all their name records.

    Candidates are ranked by preferred type, then lowest name id, then earliest date. The selected
    date may be null.
    """
    return select_birth_dates(open_records(spark, source))


def roster(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return everyone held in a facility on ``as_of``, with their raw codes and birth date.

    People without a person record or a birth record are excluded. Overlapping stays, overlapping
    legal statuses and conflicting person records produce multiple rows per person.
    """
    records = open_records(spark, source)
    dates = [records.report_date(as_of)]
    current_stays = get_current_stays_as_of(records, dates)
    people = get_people_as_of(records, dates, current_stays)
    return join_salted(people, current_stays, PERSON_DATE_KEY).select(*ROSTER_COLUMNS)


def label_roster(
    spark: SparkSession,
    source: Source,
    as_of: DateLike | None = None,
    labels: Labels = STANDARD_LABELS,
) -> DataFrame:
    """Return the roster with codes mapped to labels, plus age, age band, race group and month.

    Rows that become identical after labelling are not deduplicated.
    """
    records = open_records(spark, source)
    dates = [records.report_date(as_of)]
    current_stays = get_current_stays_as_of(records, dates, labels)
    people = with_labels(get_people_as_of(records, dates, current_stays), labels)
    return join_salted(people, current_stays, PERSON_DATE_KEY).select(*LABELLED_COLUMNS)


def facility_labels(
    spark: SparkSession, source: Source, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Return each location's raw name, report label and history row count."""
    records = open_records(spark, source)
    location_names = (
        records["body_loc_cd"].select(LOCATION, "body_loc_desc").dropna(subset=LOCATION)
    )
    history_counts = count_per_key(
        records["ofndr_loc_hist"], [LOCATION], "history_rows"
    )
    return (
        location_names.distinct()
        .withColumn("facility", labels.facility(F.col("body_loc_desc")))
        .join(history_counts, LOCATION, "left")
        .fillna({"history_rows": 0})
    )


def cohort_history(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return the full location history of everyone on the roster, for a cohort of any size."""
    records = open_records(spark, source)
    held_people = get_held_people(records, records.report_date(as_of))
    return restrict_to(records["ofndr_loc_hist"], held_people, [PERSON])


def select_birth_dates(records: Records) -> DataFrame:
    """Select one birth date per person, using the ranking described in ``birth_dates``."""
    candidates = get_birth_date_candidates(records)
    best_per_person = pick_preferred(
        candidates, [PERSON], F.col("preferred"), F.col("name_id")
    )
    return best_per_person.select(PERSON, "dob")


def get_birth_date_candidates(records: Records) -> DataFrame:
    """Join each name record to its best birth date, deduplicating first to avoid join fan-out."""
    is_preferred = F.col("dob_typ_cd") == PREFERRED_BIRTH_DATE_TYPE
    birth_records = records["ofndr_dob"].select(
        "name_id", "dob", is_preferred.alias("preferred")
    )
    dob_nulls_first = F.coalesce(F.unix_date("dob"), F.lit(-(2**31)))
    best_per_name = pick_preferred(
        birth_records, ["name_id"], F.col("preferred"), dob_nulls_first
    )
    return join_summary(
        drop_null_person_ids(records["ofndr_name"]), best_per_name, ["name_id"]
    )


def get_names_with_birth_record(records: Records) -> DataFrame:
    """Return the name records that have a birth record, even if its date is null."""
    return restrict_to(records["ofndr_name"], records["ofndr_dob"], ["name_id"])


def filter_reportable(records: Records, people: DataFrame) -> DataFrame:
    """Keep people who have the person and birth records that a roster requires.

    Expects input that is already aggregated per person.
    """
    for required_table in (records["ofndr"], get_names_with_birth_record(records)):
        people = people.join(
            required_table.select(PERSON).distinct(), PERSON, "left_semi"
        )
    return people


def get_held_people(records: Records, as_of: date) -> DataFrame:
    """Return the distinct person ids on the roster on ``as_of``, without computing attributes."""
    current_stays = active_at(
        get_stays(records), "assgn_dt", "end_dt", as_of, records.today
    )
    return filter_reportable(records, current_stays.select(PERSON).distinct())


def get_current_stays_as_of(
    records: Records, dates: Sequence[date], labels: Labels | None = None
) -> DataFrame:
    """Return each person's active stays, deduplicated by raw facility name and arrival date.

    If ``labels`` is given, facility names are replaced with labels after deduplication.
    """
    distinct_stays = (
        _get_stay_locations_as_of(records, dates, labels)
        .drop(LOCATION, "end_dt")
        .distinct()
    )
    if labels is None:
        return distinct_stays
    return distinct_stays.drop("body_loc_desc").withColumnRenamed(
        "facility", "body_loc_desc"
    )


def get_legal_statuses_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the distinct raw legal status codes per person and date."""
    statuses = get_active_rows(records, "ofndr_lgl_stat", dates)
    return statuses.select(*PERSON_DATE_KEY, "lgl_stat_cd").distinct()


def with_person_codes(
    records: Records, dates: Sequence[date], held_people: DataFrame
) -> DataFrame:
    """Join birth date, race, sex and legal status onto rows keyed by person and date.

    People without a birth or person record are dropped. Each side is deduplicated before the join,
    so duplicate rows never cause fan-out.
    """
    return (
        held_people.join(select_birth_dates(records), PERSON)
        .join(records["ofndr"].distinct(), PERSON)
        .join(get_legal_statuses_as_of(records, dates), PERSON_DATE_KEY, "left")
    )


def get_people_as_of(
    records: Records, dates: Sequence[date], current_stays: DataFrame
) -> DataFrame:
    """Return one row per date, held person and code combination, with a ``stays`` count."""
    return with_person_codes(
        records, dates, count_per_key(current_stays, PERSON_DATE_KEY, "stays")
    )


def with_labels(people: DataFrame, labels: Labels) -> DataFrame:
    """Map the codes from ``with_person_codes`` to labels, and add age, age band and month."""
    return people.withColumns(
        {
            "sex": labels.sex.label(F.col("sex")),
            "lgl_stat_cd": labels.legal_status.label(F.col("lgl_stat_cd")),
            "race_type": labels.race.label(F.col("race_cd")),
            "age": age_years("dob", AS_OF),
            "date": period_label(AS_OF, "month"),
        }
    ).withColumn("age_group", age_group(F.col("age")))


def get_residents_as_of(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return the labelled roster for counting, with each person's stays merged per ``facility``.

    Each merged stay has a ``first_arrival`` and a ``last_arrival``. The raw codes are in ``raw``.
    """
    stays_by_facility = (
        _get_stay_locations_as_of(records, dates, STANDARD_LABELS)
        .groupBy(*PERSON_DATE_KEY, "facility")
        .agg(
            F.min("assgn_dt").alias("first_arrival"),
            F.max("assgn_dt").alias("last_arrival"),
        )
    )
    residents = with_person_codes(records, dates, stays_by_facility)
    raw_codes = F.struct("sex", "lgl_stat_cd", "race_cd")
    return with_labels(residents.withColumn("raw", raw_codes), STANDARD_LABELS)


def _get_stay_locations_as_of(
    records: Records, dates: Sequence[date], labels: Labels | None
) -> DataFrame:
    """Return the active stays with their facility names.

    Labels are expensive to compute, so they are added to the lookup table rather than to each stay.
    """
    facility_lookup = facilities(records)
    if labels is not None:
        facility_lookup = facility_lookup.withColumn(
            "facility", labels.facility(F.col("body_loc_desc"))
        )
    return decode(
        get_active_rows(records, "ofndr_loc_hist", dates), (facility_lookup, LOCATION)
    )
