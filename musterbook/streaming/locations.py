"""Streaming jobs for location records.

Each job maintains a ``StoredTable`` at ``path`` and resumes from its checkpoint on restart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from musterbook.dates import DateLike, to_date
from musterbook.functions import date_literal, first_that_applies, latest_first
from musterbook.operators import covered_spans, first_per_key, flag_exists, span_edges
from musterbook.plans.history import LOCATION, facilities, drop_null_person_ids
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import Scratch, StoredTable
from musterbook.streaming.feeds import (
    get_checkpoint_path,
    deduplicate_with_counts,
    start_foreach_batch_query,
)

CENSUS_SCHEMA = (
    StructType()
    .add(LOCATION, LongType())
    .add("day", DateType())
    .add("arrivals", LongType())
    .add("departures", LongType())
    .add("census", LongType())
)


def ingest_stays(
    feed_df: DataFrame,
    source: Source,
    path: str,
    quarantine_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each valid location record exactly once, even if it is duplicated or arrives late.

    ``source`` supplies the location codes. Invalid records are written to ``quarantine_path`` with
    the rejection ``reason`` and the number of ``copies`` received.
    """
    spark = feed_df.sparkSession
    location_codes_df = open_records(spark, source)["body_loc_cd"]
    rejection_reason = first_that_applies(
        {
            "no_person": F.col(PERSON).isNull(),
            "no_start": F.col("assgn_dt").isNull(),
            "unknown_location": ~F.col("listed"),
            "reversed": F.col("end_dt") < F.col("assgn_dt"),
        }
    )
    flagged_df = flag_exists(feed_df, location_codes_df, [LOCATION], "listed")
    validated_df = flagged_df.select(*feed_df.columns, rejection_reason.alias("reason"))
    table = StoredTable(spark, path, feed_df.schema)
    quarantine_schema = StructType([*validated_df.schema]).add("copies", LongType())
    quarantine = StoredTable(spark, quarantine_path, quarantine_schema, feed_df.columns)
    get_checkpoint_path(table, quarantine)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = table.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        )
        with Scratch(spark) as scratch:
            deduped_df = deduplicate_with_counts(batch_df, history_df, scratch)
            if not quarantine.has_reached(batch_id):
                quarantine.upsert(
                    deduped_df.filter(F.col("reason").isNotNull()), batch_id
                )
            table.append(
                deduped_df.filter(F.col("reason").isNull() & F.col("is_new")), batch_id
            )

    return start_foreach_batch_query(
        validated_df, table, process_batch, trigger_interval
    )


def track_facility_census(
    feed_df: DataFrame, source: Source, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily arrivals, departures and census per facility. Late records update past days.

    ``source`` supplies the location codes. Movements are stored for all dates, including future
    ones, so the job can run indefinitely; ``read_census`` filters to past dates. The table has at
    most one row per facility and day, so each batch overwrites it. Distinct stays are stored in a
    log table for deduplication.
    """
    spark = feed_df.sparkSession
    source_tables = open_records(spark, source)
    stays_df = drop_null_person_ids(feed_df).join(
        facilities(source_tables), LOCATION, "left_semi"
    )
    table = StoredTable(spark, path, CENSUS_SCHEMA)
    log_schema = StructType([*stays_df.schema]).add("batch_id", LongType())
    input_log = StoredTable(spark, f"{path}/received", log_schema)
    get_checkpoint_path(table, input_log)
    delta = F.col("step")
    census = F.sum(F.col("arrivals") - F.col("departures")).over(
        Window.partitionBy(LOCATION).orderBy("day")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not input_log.has_reached(batch_id):
            with Scratch(spark) as scratch:
                new_stays_df = deduplicate_with_counts(
                    batch_df, input_log.read(), scratch
                ).filter("is_new")
                input_log.append(
                    new_stays_df.withColumn("batch_id", F.lit(batch_id)), batch_id
                )
        batch_stays_df = input_log.read().filter(F.col("batch_id") == batch_id)
        spans_df = covered_spans(batch_stays_df, "assgn_dt", "end_dt", date.max)
        movements_df = span_edges(spans_df, [LOCATION]).select(
            LOCATION, "day", (delta > 0).cast("long"), (delta < 0).cast("long")
        )
        totals_df = (
            table.read()
            .drop("census")
            .union(movements_df)
            .groupBy(LOCATION, "day")
            .agg(
                F.sum("arrivals").alias("arrivals"),
                F.sum("departures").alias("departures"),
            )
        )
        table.overwrite(totals_df.withColumn("census", census), batch_id)

    return start_foreach_batch_query(stays_df, table, process_batch, trigger_interval)


def read_census(spark: SparkSession, path: str, today: DateLike) -> DataFrame:
    """Read the ``track_facility_census`` table, filtered to dates before ``today``."""
    return (
        StoredTable(spark, path)
        .read()
        .filter(F.col("day") < date_literal(to_date(today)))
    )


def track_latest_location(
    feed_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each person's latest location record by start date, regardless of arrival order.

    Ties are broken by latest end date (null counts as latest), then by lowest location code.
    """
    latest_df = first_per_key(
        feed_df.dropna(subset=[PERSON, LOCATION, "assgn_dt"]),
        [PERSON],
        [latest_first("assgn_dt"), latest_first("end_dt"), LOCATION],
    )
    table = StoredTable(feed_df.sparkSession, path, latest_df.schema, key=[PERSON])
    return start_foreach_batch_query(latest_df, table, table.upsert, trigger_interval)
