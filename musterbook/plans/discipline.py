"""Disciplinary filings ("write-ups"). Duplicate rows always count as separate filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import (
    PERIOD_STYLES,
    date_parts,
    month_start,
    period_label,
    previous_month_end,
    year_of,
)
from musterbook.operators import (
    START,
    STOP,
    close_intervals,
    count_month_to_date,
    count_per_key,
    enrich,
    events_since,
    merge_spans,
    overlay_histories,
    repeat_rows,
    span_covers,
    span_days,
    split_by_period,
    top_with_ties,
)
from musterbook.plans.attributes import count_writeups_as_of
from musterbook.plans.history import (
    LOCATION,
    count_daily_filings,
    drop_null_person_ids,
    get_stay_spans,
)
from musterbook.plans.rosters import (
    get_current_stays_as_of,
    get_held_people,
    get_residents_as_of,
)
from musterbook.sources import (
    HISTORY_START,
    INTERVAL_TABLES,
    PERSON,
    Records,
    Source,
    open_records,
)


def filing_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily and month-to-date filings, with period labels for reports, folders and files."""
    filing_date = F.col("filing_dt")
    dated_filings = open_records(spark, source)["dcpln_case"].filter(
        filing_date.isNotNull()
    )
    month_window = Window.partitionBy(month_start(filing_date)).orderBy(filing_date)
    return count_per_key(dated_filings, [filing_date], "filings").select(
        filing_date,
        "filings",
        F.sum("filings").over(month_window).alias("month_to_date"),
        *(
            date_parts(filing_date)[part].alias(part)
            for part in ("year", "month", "day")
        ),
        month_start(filing_date).alias("month_start"),
        previous_month_end(filing_date).alias("previous_month_end"),
        *(
            period_label(filing_date, style).alias(f"{style}_label")
            for style in PERIOD_STYLES
        ),
    )


def filings_in_context(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each filing with the location and custody level as of its filing date.

    Where records overlap, the one with the latest start is used, so filings are not duplicated.
    """
    records = open_records(spark, source)
    filings = records["dcpln_case"]
    filing_date = F.col("filing_dt")
    histories = {
        "filings": count_daily_filings(filings).withColumns(
            {START: filing_date, STOP: F.date_add(filing_date, 1)}
        ),
        LOCATION: _get_recorded_spans(records, "ofndr_loc_hist"),
        "base_cstdy_lvl_cd": _get_recorded_spans(records, "ofndr_clfn"),
    }
    enriched = overlay_histories(
        PERSON, histories, (HISTORY_START, records.today)
    ).select(
        PERSON,
        F.col(START).alias("filing_dt"),
        LOCATION,
        F.col(f"{LOCATION}_since").alias("assgn_dt"),
        "base_cstdy_lvl_cd",
        "filings",
    )
    incomplete = filings.filter(F.col(PERSON).isNull() | filing_date.isNull())
    return repeat_rows(enriched, "filings").unionByName(
        incomplete, allowMissingColumns=True
    )


def writeup_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute filings per 1,000 bed days by facility and year."""
    records = open_records(spark, source)
    stay_spans = merge_spans(get_stay_spans(records), [PERSON, LOCATION])
    filings = count_daily_filings(records["dcpln_case"]).withColumnRenamed(
        PERSON, "accused"
    )
    join_condition = [
        F.col("accused") == F.col(PERSON),
        F.trunc("filing_dt", "year") == F.col("year"),
        span_covers(F.col("filing_dt")),
    ]
    return (
        split_by_period(stay_spans, "year", "year")
        .join(filings, join_condition, "left")
        .groupBy(PERSON, LOCATION, "year", START, STOP)
        .agg(F.coalesce(F.sum("filings"), F.lit(0)).alias("filings"))
        .groupBy(LOCATION, year_of("year").alias("year"))
        .agg(F.sum(span_days()).alias("bed_days"), F.sum("filings").alias("filings"))
        .withColumn("per_1000_days", F.col("filings") * 1000 / F.col("bed_days"))
    )


def top_writeups_per_facility(
    spark: SparkSession, source: Source, as_of: DateLike | None = None, places: int = 10
) -> DataFrame:
    """Return each facility's people with the most filings in their current stay, keeping ties."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    arrivals = (
        get_residents_as_of(records, [report_date])
        .select("facility", PERSON, "first_arrival")
        .distinct()
    )
    filings = count_daily_filings(records["dcpln_case"])
    counts = (
        events_since(
            arrivals, filings, [PERSON], "first_arrival", "filing_dt", report_date
        )
        .groupBy("facility", PERSON)
        .agg(F.sum("filings").alias("writeups"))
    )
    return top_with_ties(counts, ["facility"], "writeups", places, "rank")


def repeat_writeups(
    spark: SparkSession, source: Source, at_least: int = 3
) -> DataFrame:
    """Return each person's filing dates with a rolling 30-day count of ``at_least`` or more."""
    filings = count_daily_filings(open_records(spark, source)["dcpln_case"])
    rolling_window = (
        Window.partitionBy(PERSON)
        .orderBy(F.unix_date("filing_dt"))
        .rangeBetween(-29, 0)
    )
    return filings.select(
        PERSON,
        "filing_dt",
        F.col("filings").alias("filings_that_day"),
        F.sum("filings").over(rolling_window).alias("filings_30d"),
    ).filter(F.col("filings_30d") >= at_least)


def writeups_hidden_by_transfer(
    spark: SparkSession, source: Source, as_of: DateLike | None = None
) -> DataFrame:
    """Find people in custody with month-to-date filings the report omits after a transfer."""
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    filed = count_month_to_date(
        records["dcpln_case"], [PERSON], "filing_dt", report_date, "filed"
    )
    counts = count_writeups_as_of(
        records,
        [report_date],
        get_current_stays_as_of(records, [report_date]),
        per_stay=False,
    )
    reported = counts.select(PERSON, F.col("writeups_month").alias("reported"))
    return (
        enrich(
            get_held_people(records, report_date).join(filed, PERSON),
            [reported],
            [PERSON],
        )
        .fillna({"reported": 0})
        .withColumn("hidden", F.col("filed") - F.col("reported"))
        .filter(F.col("hidden") > 0)
    )


def _get_recorded_spans(records: Records, table: str) -> DataFrame:
    """Return an interval table's spans, closing open ones at today and keeping future end dates."""
    code_col, start_col, end_col = INTERVAL_TABLES[table]
    closed_intervals = close_intervals(
        drop_null_person_ids(records[table]), end_col, records.today
    )
    spans = closed_intervals.select(
        PERSON, code_col, F.col(start_col).alias(START), F.col(end_col).alias(STOP)
    )
    return spans.filter(F.col(START) < F.col(STOP))
