"""Point-in-time report lookups, with a separate as-of date for each person.

Case reviews and studies need a person's state on a specific date, such as that of a hearing or a
discharge. Running the full report for each date would list everyone thousands of times. Instead,
each request is joined only to that person's spans, so the cost scales with the number of requests.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import date_literal
from musterbook.operators import AS_OF, START, STOP, join_within, repeat_rows
from musterbook.plans.codes import STANDARD_LABELS, Labels
from musterbook.plans.dossiers import load_dossiers
from musterbook.plans.movements import is_ongoing, get_custody_spells
from musterbook.plans.report import build_counted_report, spans_between
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import materialize

_REQUEST_TYPES = {AS_OF: ("date",), PERSON: ("tinyint", "smallint", "int", "bigint")}


def report_for_people(
    spark: SparkSession,
    source: Source,
    requests: DataFrame,
    *,
    fan_out: bool = False,
    labels: Labels = STANDARD_LABELS,
) -> DataFrame:
    """Return the report rows for each (``ofndr_num``, ``as_of``) pair in ``requests``.

    The result has ``as_of`` and the 17 report columns. Requests are deduplicated and their other
    columns ignored. A request with a null key, or for someone not on that date's report, returns
    no rows. Unlike in the full report, ``fan_out`` defaults to ``False``.

    With a landed source, only the requests are shuffled; the dossiers keep their bucketing.
    """
    for col_name, allowed_types in _REQUEST_TYPES.items():
        if dict(requests.dtypes).get(col_name) not in allowed_types:
            raise ValueError(
                f"the requests need a column {col_name} of type {allowed_types[-1]}"
            )
    records = open_records(spark, source)
    request_keys = materialize(
        requests.select(AS_OF, F.col(PERSON).cast("long")).dropna().distinct()
    )
    date_range = [
        day or records.today
        for day in request_keys.agg(F.min(AS_OF), F.max(AS_OF)).first()
    ]
    dossiers = load_dossiers(spark, records, date_range, request_keys).with_spans(
        bucketed=partial(spans_between, *date_range, records.today),
        loose=partial(
            _join_by_person_and_block, request_keys, *date_range, records.today
        ),
    )
    counted_report = build_counted_report(
        dossiers, lambda df: df.join(request_keys, PERSON), fan_out, labels
    )
    return repeat_rows(counted_report, "copies")


def discharge_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's report rows as of the last day of every completed custody spell.

    This shows, for example, who was discharged directly from segregation, unsentenced, or without
    a job. Rows match the report without fan-out, with that last day as ``as_of``. As in any report,
    release and parole dates are the currently recorded values, not point-in-time values.
    """
    records = open_records(spark, source)
    completed_spells = get_custody_spells(records).filter(~is_ongoing(records))
    return report_for_people(
        spark,
        records,
        completed_spells.select(PERSON, F.date_sub(STOP, 1).alias(AS_OF)),
    )


def _join_by_person_and_block(
    wanted: DataFrame, first: date, last: date, today: date, spans: DataFrame
) -> DataFrame:
    """Range-join requests to active spans, clipped to the period so distant ends add no blocks."""
    clip_exprs = {
        "recorded_start": F.col(START),
        START: F.greatest(START, date_literal(first)),
        STOP: F.least("end", F.date_add(date_literal(last), 1)),
    }
    clipped_spans = spans_between(first, last, today, spans).withColumns(clip_exprs)
    active_spans = join_within(
        wanted, clipped_spans.filter(F.col(START) < F.col(STOP)), [PERSON], AS_OF
    )
    return active_spans.drop(START, STOP).withColumnRenamed("recorded_start", START)
