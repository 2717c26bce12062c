"""The institutional report: everyone held in a facility on a date, in 17 columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from musterbook.dates import DateLike
from musterbook.functions import flag_label
from musterbook.operators import (
    AS_OF,
    active_between,
    active_on,
    close_intervals,
    for_each_date,
    join_salted,
    repeat_rows,
)
from musterbook.plans.codes import STANDARD_LABELS, Labels
from musterbook.plans.dossiers import (
    BED,
    JOB,
    LEVEL,
    SEGREGATION,
    STATUS,
    STAY,
    Dossiers,
    load_dossiers,
)
from musterbook.plans.rosters import PERSON_DATE_KEY, with_labels
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import export_by_group, materialize

FACILITY_COLUMN = "body_loc_desc"

REPORT_SCHEMA = (
    StructType()
    .add(PERSON, LongType())
    .add("age", LongType())
    .add("lgl_stat_cd", StringType())
    .add("race_type", StringType())
    .add("sex", StringType())
    .add("dob", DateType())
    .add("assgn_dt", DateType())
    .add(FACILITY_COLUMN, StringType())
    .add("release", DateType())
    .add("ad_seg", StringType())
    .add("bed_assign", StringType())
    .add("parole_date", DateType())
    .add("furlough_date", DateType())
    .add("custody_level", StringType())
    .add("writeups", LongType())
    .add("writeups_month", LongType())
    .add("employed", StringType())
)

# Maximum number of facility labels to precompute; any others are computed per row.
MAX_PRECOMPUTED_LABELS = 500

# Maps each span kind to its array column name and the SQL expression for its report fields.
_SPAN_ARRAYS = {
    STAY: ("stays", f"struct(text AS {FACILITY_COLUMN}, start AS assgn_dt)"),
    STATUS: ("statuses", "struct(text AS lgl_stat_cd)"),
    SEGREGATION: ("segregation", "struct(text AS ad_seg, since)"),
    LEVEL: ("levels", "struct(text AS custody_level)"),
    BED: ("beds", "struct(text AS bed_assign, copies AS bed_copies)"),
    JOB: ("jobs", "true"),
}

# Aggregates a person's arrivals and daily filing counts in date order. Each filing counts once per
# stay that started on or before the filing date, capped at ``limit``.
_WRITEUPS_SQL = """aggregate(
    sort_array(concat(
        transform(stays, stay -> struct(stay.assgn_dt AS filing_dt, 0L AS filings)),
        filings
    )),
    struct(0 AS begun, 0L AS total, 0L AS monthly),
    (so_far, day) -> struct(
        least(so_far.begun + int(day.filings = 0), {limit}) AS begun,
        so_far.total + so_far.begun * day.filings AS total,
        so_far.monthly + so_far.begun * day.filings * int(day.filing_dt >= trunc(as_of, 'month'))
            AS monthly
    )
)"""


def institutional_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike | None = None,
    today: DateLike | None = None,
    *,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
    export_to: str | None = None,
) -> DataFrame:
    """Return everyone held in a facility on ``as_of``, with status, housing, dates and conduct.

    ``as_of`` is a date or year-first string and defaults to the last day of the month before
    ``today``. ``today`` is the end date for open intervals and defaults to the source's value.

    A person with conflicting records, such as two beds, has k rows, one per combination. In the
    established report format (``fan_out``), each of those rows appears k times and every filing is
    counted once per combination. Set ``fan_out=False`` to get additive totals.

    Nothing is written unless ``export_to`` specifies a root directory for per-facility exports.
    """
    records = open_records(spark, source, today)
    report_date = records.report_date(as_of)
    counted_report = build_report_for_dates(
        load_dossiers(spark, records, [report_date]),
        [report_date],
        records.today,
        fan_out,
        labels,
    )
    report = repeat_rows(counted_report.drop(AS_OF), "copies")
    if export_to is not None:
        report = materialize(report)
        settings = get_report_settings(records, fan_out, labels)
        export_by_group(
            report, FACILITY_COLUMN, export_to, report_date, settings=settings
        )
    return report


def institutional_report_no_fan_out(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Return the report with one row per record combination and each filing counted once."""
    return institutional_report(spark, source, as_of, fan_out=False)


def get_report_settings(
    records: Records, fan_out: bool, labels: Labels
) -> dict[str, object]:
    """Return the report's inputs other than its date and source data, for export metadata."""
    return {"fan_out": fan_out, "labels": labels, "today": records.today}


def build_report_for_dates(
    dossiers: Dossiers,
    dates: Sequence[date],
    today: date,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
) -> DataFrame:
    """Run ``build_counted_report`` for all ``dates`` in a single pass over the dossiers."""
    filter_active = partial(
        active_on, start="start", end="end", dates=dates, today=today
    )
    filtered_dossiers = dossiers.with_spans(
        partial(spans_between, min(dates), max(dates), today), filter_active
    )
    return build_counted_report(
        filtered_dossiers, partial(for_each_date, dates=dates), fan_out, labels
    )


def spans_between(first: date, last: date, today: date, spans: DataFrame) -> DataFrame:
    """Return spans that may be active from ``first`` through ``last``; open spans end ``today``."""
    candidate_spans = spans.filter(active_between("start", "end", first, last, today))
    return close_intervals(candidate_spans, "end", today)


def build_counted_report(
    dossiers: Dossiers,
    add_as_of: Callable[[DataFrame], DataFrame],
    fan_out: bool,
    labels: Labels,
) -> DataFrame:
    """Build the report for the ``as_of`` dates that ``add_as_of`` adds to a DataFrame of people.

    Bucketed spans must have an end date; they are aggregated once per person, regardless of the
    number of dates. Loose spans must have one row per ``as_of`` on which they are active.

    Duplicate rows are represented by one row with a ``copies`` count. The number of distinct codes
    and dates bounds every per-person array except beds. Where beds are not otherwise bounded, they
    remain separate rows and are joined last, with salting to spread them across tasks.
    """
    report_parts = []
    if dossiers.bucketed_spans is not None:
        histories = _aggregate_histories(dossiers.bucketed_spans).join(
            dossiers.facts, PERSON
        )
        people = _explode_record_combinations(
            _get_held_from_histories(add_as_of(histories)), fan_out
        )
        report_parts.append(people.select("*", F.inline_outer("beds")))
    if dossiers.loose_spans is not None:
        active_spans = dossiers.loose_spans
        beds = (
            active_spans.filter(F.col("kind") == BED)
            .groupBy(*PERSON_DATE_KEY, F.col("text").alias("bed_assign"))
            .agg(F.sum("copies").alias("bed_copies"))
        )
        people = _explode_record_combinations(
            _aggregate_active_spans(active_spans).join(dossiers.facts, PERSON), fan_out
        )
        report_parts.append(join_salted(people, beds, PERSON_DATE_KEY, "left"))
    report = with_labels(
        reduce(DataFrame.unionByName, report_parts), labels
    ).withColumns(
        {
            FACILITY_COLUMN: _facility_label(dossiers.facilities, labels),
            "ad_seg": F.coalesce("ad_seg", F.lit("")),
            "furlough_date": F.when(
                F.col("last_furlough") > F.col(AS_OF), F.col("last_furlough")
            ),
            "employed": flag_label(F.col("employed")),
            "copies": F.col("copies") * F.coalesce("bed_copies", F.lit(1)),
        }
    )
    return report.select(AS_OF, *REPORT_SCHEMA.names, "copies")


def _facility_label(facilities: DataFrame | None, labels: Labels) -> Column:
    """Return the facility label expression, using precomputed labels where available.

    A map lookup is much cheaper than trimming, matching and capitalising the name on every row.
    """
    name_col = F.col(FACILITY_COLUMN)
    label_expr = labels.facility(name_col)
    if facilities is None:
        return label_expr
    precomputed_labels = dict(
        facilities.filter(name_col.isNotNull())
        .select(name_col, label_expr)
        .take(MAX_PRECOMPUTED_LABELS)
    )
    if not precomputed_labels:
        return label_expr
    label_map = F.map_from_arrays(
        F.lit(list(precomputed_labels)), F.lit(list(precomputed_labels.values()))
    )
    return F.coalesce(F.try_element_at(label_map, name_col), label_expr)


def _explode_record_combinations(held_people: DataFrame, fan_out: bool) -> DataFrame:
    """Explode each held person into one row per combination of their records, excluding beds."""
    latest_types_sql = "filter(segregation, type -> type.since <=> latest_since)"
    filings_since_arrival_sql = (
        "filter(filings, filed -> filed.filing_dt <= as_of AND filed.filing_dt >= came)"
    )
    writeups_sql = _WRITEUPS_SQL.format(limit="size(stays)" if fan_out else 1)
    optional_arrays = ("statuses", "segregation", "levels")
    rows_per_stay_sql = " * ".join(
        [
            "n_beds * size(codes)",
            *(f"greatest(size({name}), 1)" for name in optional_arrays),
        ]
    )
    people = (
        held_people.withColumn("segregation", F.expr(latest_types_sql))
        .withColumn("came", F.array_min("stays.assgn_dt"))
        .withColumn("filings", F.expr(filings_since_arrival_sql))
        .selectExpr(
            "*",
            f"{rows_per_stay_sql if fan_out else 1} AS weight",
            f"if(size(filings) > 0, {writeups_sql}, NULL) AS counted",
        )
    )
    return people.selectExpr(
        "*",
        "weight * coalesce(counted.total, 0) AS writeups",
        "weight * coalesce(counted.monthly, 0) AS writeups_month",
        f"{'weight * size(stays)' if fan_out else 1} AS copies",
    ).select(
        "*", F.inline("stays"), F.inline("codes"), *map(F.inline_outer, optional_arrays)
    )


def _aggregate_histories(spans: DataFrame) -> DataFrame:
    """Collect each person's spans into one array per kind, dropping people without a stay."""
    agg_exprs = [
        f"collect_list(if(kind = '{kind}', struct(start, end, {value_sql} AS value), NULL)) AS {name}"
        for kind, (name, value_sql) in _SPAN_ARRAYS.items()
    ]
    return spans.groupBy(PERSON).agg(*map(F.expr, agg_exprs)).filter("size(stays) > 0")


def _get_held_from_histories(histories: DataFrame) -> DataFrame:
    """Filter histories to the people held and the spans active on each row's ``as_of``.

    Takes ``_aggregate_histories`` output with an added ``as_of`` column and returns rows in the
    format of ``_aggregate_active_spans``.
    """
    is_active_sql = "span -> span.start <= as_of AND as_of < span.end"
    active_arrays = {
        name: F.expr(f"array_distinct(filter({name}, {is_active_sql}).value)")
        for name in ("stays", "statuses", "segregation", "levels")
    }
    active_arrays["beds"] = F.expr(f"filter(beds, {is_active_sql}).value")
    summary_columns = {
        "latest_since": F.array_max("segregation.since"),
        "n_beds": F.expr(
            "greatest(aggregate(beds, 0L, (n, bed) -> n + bed.bed_copies), 1)"
        ),
        "employed": F.expr(f"exists(jobs, {is_active_sql})"),
    }
    held_people = histories.filter(f"exists(stays, {is_active_sql})")
    return (
        held_people.withColumns(active_arrays).withColumns(summary_columns).drop("jobs")
    )


def _aggregate_active_spans(active_spans: DataFrame) -> DataFrame:
    """Return one row per date and held person, with their active spans aggregated by kind."""

    def value_if_kind(kind: str, value_sql: str | None = None) -> Column:
        return F.expr(
            f"if(kind = '{kind}', {value_sql or _SPAN_ARRAYS[kind][1]}, NULL)"
        )

    aggregations = {
        "stays": F.collect_set(value_if_kind(STAY)),
        "statuses": F.collect_set(value_if_kind(STATUS)),
        "segregation": F.collect_set(value_if_kind(SEGREGATION)),
        "latest_since": F.max("since"),
        "levels": F.collect_set(value_if_kind(LEVEL)),
        "beds": F.collect_list(value_if_kind(BED)),
        "n_beds": F.coalesce(F.sum(value_if_kind(BED, "copies")), F.lit(1)),
        "employed": F.bool_or(F.col("kind") == JOB),
    }
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        active_spans.groupBy(*PERSON_DATE_KEY).agg(*agg_exprs).filter("size(stays) > 0")
    )
