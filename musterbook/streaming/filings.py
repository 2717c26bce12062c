"""Streaming jobs for disciplinary filings. Identical rows count as separate filings.

Each job maintains a ``StoredTable`` at ``path`` and resumes from its checkpoint on restart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from musterbook.dates import DateLike, to_date
from musterbook.functions import date_literal, month_start
from musterbook.operators import (
    START,
    STOP,
    count_events_within,
    join_summary,
    mark_runs,
    restrict_to,
    summarize_runs,
)
from musterbook.plans.history import drop_null_person_ids
from musterbook.sources import PERSON
from musterbook.storage import Buckets, Scratch, StoredTable, materialize
from musterbook.streaming.feeds import start_foreach_batch_query

# Maximum number of days between consecutive filings in the same run.
MAX_GAP_DAYS = 14

RUN_SCHEMA = (
    StructType()
    .add(PERSON, LongType())
    .add("first_filing_dt", DateType())
    .add("last_filing_dt", DateType())
    .add("filings", LongType())
)


def track_monthly_writeups(
    feed_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the filing count and latest filing date per person and month."""
    counts_df = (
        feed_df.dropna(subset=[PERSON, "filing_dt"])
        .groupBy(PERSON, month_start("filing_dt").alias("month"))
        .agg(F.count("*").alias("writeups"), F.max("filing_dt").alias("last_filing_dt"))
    )
    table = StoredTable(
        feed_df.sparkSession, path, counts_df.schema, key=[PERSON, "month"]
    )
    return start_foreach_batch_query(counts_df, table, table.upsert, trigger_interval)


def track_filing_runs(
    feed_df: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    buckets: Buckets = Buckets(PERSON),
) -> StreamingQuery:
    """Sessionize each person's filings into runs. Use ``read_bursts`` to read only long runs.

    Short runs are stored too, because a late filing can extend a run or merge two. Each batch
    replaces all runs for the people it contains, so no stale rows remain.
    """
    table = StoredTable(feed_df.sparkSession, path, RUN_SCHEMA, [PERSON], buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = (
            table.read(among=batch_df.select(PERSON).distinct())
            .union(batch_df.select(PERSON, "filing_dt", "filing_dt", F.lit(1)))
            .withColumns(
                {START: F.col("first_filing_dt"), STOP: F.date_add("last_filing_dt", 1)}
            )
        )
        filing_count = F.sum("filings").alias("filings")
        marked_df = mark_runs(
            spans_df, [PERSON], carried=[filing_count], gap=MAX_GAP_DAYS - 1
        )
        runs_df = summarize_runs(marked_df, [PERSON], filing_count).withColumns(
            {"first_filing_dt": F.col(START), "last_filing_dt": F.date_sub(STOP, 1)}
        )
        table.upsert(runs_df, batch_id)

    return start_foreach_batch_query(
        feed_df.dropna(subset=[PERSON, "filing_dt"]),
        table,
        process_batch,
        trigger_interval,
    )


def read_bursts(spark: SparkSession, path: str, min_filings: int = 3) -> DataFrame:
    """Read the runs written by ``track_filing_runs`` that have at least ``min_filings`` filings."""
    return StoredTable(spark, path).read().filter(F.col("filings") >= min_filings)


def track_writeups_in_stay(
    locations_df: DataFrame,
    filings_df: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    buckets: Buckets = Buckets(PERSON),
) -> StreamingQuery:
    """Maintain the filing count and latest filing date for each location record with filings.

    Open records are treated as unbounded; ``read_writeups_in_stay`` applies a cutoff date. Either
    feed may lag the other indefinitely, so all input is stored in a log table. Each batch looks up
    only its own person IDs in the log, then recomputes counts for its location records and for
    existing records that overlap its filings.
    """
    spark = locations_df.sparkSession
    stay_columns = locations_df.columns
    bounds = _span_bounds(date.max)
    combined_df = drop_null_person_ids(
        locations_df.unionByName(filings_df, allowMissingColumns=True)
    )
    schema = (
        StructType([*locations_df.schema])
        .add("writeups", "long")
        .add("last_filing_dt", "date")
    )
    table = StoredTable(spark, path, schema, key=stay_columns)
    input_log = StoredTable(
        spark, f"{path}/received", combined_df.schema, buckets=buckets
    )

    def find_overlapping_stays(df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Return location records that overlap the person's filing date range in ``events_df``."""
        date_ranges_df = (
            events_df.dropna(subset="filing_dt")
            .groupBy(PERSON)
            .agg(F.min("filing_dt").alias("first"), F.max("filing_dt").alias("last"))
        )
        overlaps = (bounds[START] <= F.col("last")) & (F.col("first") < bounds[STOP])
        spans_df = df.filter(bounds[START] < bounds[STOP])
        return (
            join_summary(spans_df, date_ranges_df, [PERSON])
            .filter(overlaps)
            .select(*stay_columns)
        )

    def process_batch(incoming_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            # Materialize so each use reads only what it needs instead of rescanning both feeds.
            batch_df = scratch.table(incoming_df)
            # Snapshot the log before appending. It can only contain this batch on a replay.
            history_df = input_log.read_buckets(batch_df)
            person_filings_df = restrict_to(
                _extract_filings(history_df), batch_df, [PERSON]
            )
            if not input_log.has_reached(batch_id):
                input_log.append(batch_df, batch_id)
                person_filings_df = person_filings_df.union(_extract_filings(batch_df))
            person_filings_df = scratch.table(person_filings_df)
            affected_df = scratch.table(
                find_overlapping_stays(history_df, batch_df)
                .union(find_overlapping_stays(batch_df, person_filings_df))
                .distinct()
            )
            table.upsert(
                _with_writeups(affected_df, person_filings_df, date.max), batch_id
            )

    return start_foreach_batch_query(
        combined_df, table, process_batch, trigger_interval
    )


def read_writeups_in_stay(spark: SparkSession, path: str, today: DateLike) -> DataFrame:
    """Read the ``track_writeups_in_stay`` table, treating open records as ending on ``today``.

    Counts are recomputed only for the few open records with a filing on or after that date.
    """
    stays_df = StoredTable(spark, path).read()
    is_overcounted = F.isnull("end_dt") & (
        F.col("last_filing_dt") >= date_literal(to_date(today))
    )
    recount_df = materialize(
        stays_df.filter(is_overcounted).drop("writeups", "last_filing_dt")
    )
    filings_df = StoredTable(spark, f"{path}/received").read(
        among=recount_df.select(PERSON).distinct()
    )
    return stays_df.filter(~is_overcounted).union(
        _with_writeups(recount_df, filings_df, to_date(today))
    )


def _extract_filings(combined_df: DataFrame) -> DataFrame:
    """Select filings with a non-null date from the union of both feeds."""
    return combined_df.filter(F.col("filing_dt").isNotNull()).select(
        PERSON, "filing_dt"
    )


def _span_bounds(default_end: date) -> dict[str, Column]:
    return {
        START: F.col("assgn_dt"),
        STOP: F.coalesce("end_dt", date_literal(default_end)),
    }


def _with_writeups(
    stays_df: DataFrame, filings_df: DataFrame, default_end: date
) -> DataFrame:
    """Add the filing count and latest filing date to each stay, dropping stays with no filings."""
    spans_df = stays_df.withColumns(_span_bounds(default_end))
    events_df = filings_df.withColumn("writeups", F.lit(1))
    counts_df = count_events_within(
        spans_df, events_df, [PERSON], "filing_dt", "writeups"
    )
    last_filing_dt = F.col("filing_dt").alias("last_filing_dt")
    return counts_df.filter(F.col("writeups") > 0).select(
        *stays_df.columns, "writeups", last_filing_dt
    )
