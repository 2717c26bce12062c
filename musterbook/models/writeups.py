"""Predict who will receive a disciplinary write-up, to plan hearings and support.

Features use only location history and past filings; race, sex and age are excluded.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike, to_date
from musterbook.functions import latest_first
from musterbook.models.classifier import area_under_roc, fit_and_score, bucketize
from musterbook.operators import AS_OF, active_on, filter_dates, first_per_key
from musterbook.plans.history import LOCATION, count_daily_filings, get_stays
from musterbook.session import estimate_partition_count
from musterbook.sources import HISTORY_START, PERSON, Records, Source, open_records
from musterbook.storage import materialize

log = logging.getLogger(__name__)

HORIZON = timedelta(days=90)

FEATURES = [
    LOCATION,
    "time_in_stay",
    "recent_filings",
    "filings_that_year",
    "older_filings",
]


def writeup_model(
    spark: SparkSession, source: Source, cutoff: DateLike | None = None
) -> DataFrame:
    """Predict the ``probability`` of a write-up within 90 days for each person held on ``cutoff``.

    The model is trained on every 90-day period of the history that ended by the cutoff. By default
    the prediction window ends on the report date, so that ``written_up`` holds the observed
    outcome.
    """
    records = open_records(spark, source)
    cutoff_date = records.report_date() - HORIZON if cutoff is None else to_date(cutoff)
    num_periods = max((cutoff_date - HISTORY_START) // HORIZON, 0)
    snapshot_dates = [
        cutoff_date - HORIZON * period for period in range(num_periods + 1)
    ]
    features_df = materialize(build_writeup_features(records, snapshot_dates))
    train_df = filter_dates(features_df, AS_OF, last=cutoff_date - HORIZON)
    scored_df = fit_and_score(
        train_df, filter_dates(features_df, AS_OF, cutoff_date), FEATURES, "written_up"
    )
    result_df = scored_df.select(PERSON, "written_up", "probability")
    log.info(
        "write-ups: area under the ROC curve %s",
        area_under_roc(result_df, "written_up"),
    )
    return result_df


def build_writeup_features(
    records: Records, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return one row per date and person held, with ``written_up`` and point-in-time ``FEATURES``.

    Rows are repartitioned before sorting or grouping, with a partition count sized to the history.
    """
    num_partitions = estimate_partition_count(
        records["ofndr_loc_hist"], records["dcpln_case"]
    )
    active_df = active_on(
        get_stays(records), "assgn_dt", "end_dt", snapshot_dates, records.today
    ).drop("end_dt")
    # A single date is a constant, which Spark drops from grouping keys but not from a repartition.
    active_df = active_df.repartition(
        num_partitions, *([AS_OF, PERSON] if len(snapshot_dates) > 1 else [PERSON])
    )
    latest_stays_df = first_per_key(
        active_df, [AS_OF, PERSON], [latest_first("assgn_dt"), LOCATION]
    )
    filings_df = count_daily_filings(
        records["dcpln_case"].repartition(num_partitions, PERSON, "filing_dt")
    )
    days_ago = F.datediff(AS_OF, "filing_dt")
    lookbacks = {
        "recent_filings": days_ago.between(0, 89),
        "filings_that_year": days_ago.between(90, 364),
        "older_filings": days_ago >= 365,
    }
    return (
        latest_stays_df.repartition(num_partitions, PERSON)
        .join(filings_df.repartition(num_partitions, PERSON), PERSON, "left")
        .groupBy(*latest_stays_df.columns)
        .agg(
            (F.count_if(days_ago.between(-HORIZON.days, -1)) > 0).alias("written_up"),
            *(
                F.sum(F.when(condition, F.col("filings"))).alias(name)
                for name, condition in lookbacks.items()
            ),
        )
        .withColumns({name: bucketize(F.col(name), [2, 3, 5, 9]) for name in lookbacks})
        .withColumn(
            "time_in_stay",
            bucketize(F.datediff(AS_OF, "assgn_dt"), [14, 90, 365, 1095]),
        )
    )
