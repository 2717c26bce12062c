"""Predict on arrival whether a stay will be long, for bed planning."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.models.classifier import area_under_roc, fit_and_score, bucketize
from musterbook.operators import START, STOP, filter_dates, max_per_key, span_days
from musterbook.plans.history import LOCATION, get_stay_spans
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import materialize

log = logging.getLogger(__name__)

LONG_STAY_DAYS = 30

FEATURES = [
    LOCATION,
    "time_free",
    "previous_length",
    "earlier_stays",
    "earlier_long_share",
]


def long_stay_model(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Predict the ``probability`` that each stay starting in ``year`` (default: last year) is long.

    The model is trained only on arrivals whose label was known before that year began.
    """
    records = open_records(spark, source)
    year = records.today.year - 1 if year is None else year
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    features_df = materialize(
        filter_dates(build_arrival_features(records), "assgn_dt", last=year_end)
    )
    train_df = filter_dates(
        features_df, "assgn_dt", last=year_start - timedelta(LONG_STAY_DAYS + 2)
    )
    scored_df = fit_and_score(
        train_df, filter_dates(features_df, "assgn_dt", year_start), FEATURES, "is_long"
    )
    result_df = scored_df.select(PERSON, LOCATION, "assgn_dt", "is_long", "probability")
    log.info(
        "long stays: area under the ROC curve %s", area_under_roc(result_df, "is_long")
    )
    return result_df


def build_arrival_features(records: Records) -> DataFrame:
    """Return one row per person, facility and arrival date, with ``is_long`` and the ``FEATURES``.

    To avoid leakage, features use only stays that started on earlier days and treat end dates after
    the arrival date as unknown. Stays are aggregated to one row per person and day before windowing.
    """
    arrivals_df = max_per_key(
        get_stay_spans(records), [PERSON, LOCATION, START], STOP, STOP
    )
    person_window = Window.partitionBy(PERSON).orderBy(F.unix_date(START))
    prior_window = person_window.rangeBetween(Window.unboundedPreceding, -1)
    known_label_window = person_window.rangeBetween(
        Window.unboundedPreceding, -LONG_STAY_DAYS - 1
    )
    is_long = span_days() > LONG_STAY_DAYS
    daily_df = arrivals_df.groupBy(PERSON, START).agg(
        F.max(STOP).alias(STOP),
        F.count("*").alias("stays"),
        F.count_if(is_long).alias("long"),
    )
    history_df = daily_df.select(
        PERSON,
        START,
        F.max(F.struct(START, STOP)).over(prior_window).alias("previous"),
        F.coalesce(F.sum("stays").over(prior_window), F.lit(0)).alias("earlier_stays"),
        (
            F.sum("long").over(known_label_window)
            / F.sum("stays").over(known_label_window)
        ).alias("earlier_long_share"),
    )
    enriched_df = arrivals_df.join(history_df, [PERSON, START])
    previous_end = F.when(
        F.col("previous").isNotNull(), F.least(F.col("previous")[STOP], START)
    )
    previous_length = F.datediff(previous_end, F.col("previous")[START])
    return enriched_df.select(
        PERSON,
        LOCATION,
        F.col(START).alias("assgn_dt"),
        is_long.alias("is_long"),
        bucketize(F.datediff(START, previous_end), [1, 30, 365]).alias("time_free"),
        bucketize(previous_length, [4, 31, 180]).alias("previous_length"),
        bucketize(F.col("earlier_stays"), [3, 10, 30]).alias("earlier_stays"),
        bucketize(F.col("earlier_long_share"), [0.1, 0.5]).alias("earlier_long_share"),
    )
