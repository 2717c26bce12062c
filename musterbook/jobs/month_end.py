"""Export the month-end report for a single date or backfill a range of months."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike, month_end, month_ends, month_folder, to_date
from musterbook.functions import date_literal
from musterbook.operators import AS_OF, repeat_rows
from musterbook.plans.codes import STANDARD_LABELS, Labels
from musterbook.plans.dossiers import (
    Dossiers,
    load_dossiers,
    prepare_shared_dossiers,
    stage_dossiers,
)
from musterbook.plans.report import (
    FACILITY_COLUMN,
    REPORT_SCHEMA,
    build_report_for_dates,
    get_report_settings,
)
from musterbook.session import run_concurrently
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import (
    Scratch,
    export_by_group,
    fresh_folder,
    is_exported,
    read_month_folder,
)

log = logging.getLogger(__name__)


def export_report(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    as_of: DateLike | None = None,
    *,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the report, by default for last month, and write one output per facility.

    Outputs are written to a folder such as ``March-2022`` under ``root``. Only existing outputs for
    the same date and facility are overwritten. Rows without a facility label are skipped. Returns
    the rows read back for that date, with the folder name in a ``folder`` column.
    """
    records = open_records(spark, source)
    report_date = records.report_date(as_of)
    root = root or fresh_folder(spark, "reports")
    with Scratch(spark) as scratch:
        dossiers = stage_dossiers(spark, records, scratch, report_date)
        report_df = build_report_for_dates(
            dossiers, [report_date], records.today, fan_out, labels
        )
        write_report_for_date(
            report_df,
            root,
            report_date,
            file_format,
            get_report_settings(records, fan_out, labels),
        )
    log.info("exported the report of %s to %s", report_date, root)
    return (
        read_report_for_date(spark, root, report_date, file_format)
        .drop(AS_OF)
        .withColumn("folder", F.lit(month_folder(report_date)))
    )


def summarize_exports(
    spark: SparkSession, root: str, month: DateLike, file_format: str = "parquet"
) -> DataFrame:
    """Return row, person and write-up totals per output in a month's folder, to verify an export."""
    return (
        read_month_folder(spark, root, to_date(month), REPORT_SCHEMA, file_format)
        .groupBy(AS_OF, FACILITY_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(PERSON).alias("people"),
            F.sum("writeups").alias("writeups_sum"),
        )
    )


def report_backfill(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    first_month: DateLike | None = None,
    last_month: DateLike | None = None,
    *,
    months_per_run: int = 6,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the month-end reports for a range of months, by default the last twelve.

    Months are processed in batches of ``months_per_run``. Each batch resumes from the completed
    exports under ``root``, just as a restart after a failure does. Raises an error if a month was
    already exported with a different file format, settings or ``today``. Returns all rows read back
    from the exports, with their ``as_of`` date.

    All months share one set of dossiers bucketed by person, either reused from a landed source or
    written up front. The source is therefore read and joined once, regardless of the month count.
    """
    records = open_records(spark, source)
    days = get_report_dates(records, first_month, last_month)
    root = root or fresh_folder(spark, "reports")
    export_options = {"fan_out": fan_out, "labels": labels, "file_format": file_format}
    is_single_batch = len(days) <= months_per_run
    with Scratch(spark) as scratch:
        export_options["dossiers"] = cache(
            lambda: prepare_shared_dossiers(
                spark, records, scratch, days, is_single_batch
            )
        )
        while exported_dates := export_missing(
            spark, records, root, days, at_most=months_per_run, **export_options
        ):
            log.info(
                "exported the reports of %s to %s",
                ", ".join(map(str, exported_dates)),
                root,
            )
    return reduce(
        DataFrame.union,
        (read_report_for_date(spark, root, day, file_format) for day in days),
    )


def export_missing(
    spark: SparkSession,
    source: Source,
    root: str,
    days: Sequence[date],
    *,
    at_most: int,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
    file_format: str = "parquet",
    dossiers: Callable[[], Dossiers] | None = None,
) -> list[date]:
    """Export the first ``at_most`` dates with no complete export under ``root`` and return them.

    The reports are built in a single pass over the source. Partially written dates are rewritten.
    ``dossiers`` is an optional factory that lets several calls share dossiers covering their dates.
    """
    if at_most < 1:
        raise ValueError(f"at least one month must be exported per run, got {at_most}")
    records = open_records(spark, source)
    export_args = (file_format, get_report_settings(records, fan_out, labels))
    missing_dates = [
        day for day in days if not is_exported(spark, root, day, *export_args)
    ][:at_most]
    if not missing_dates:
        return []
    batch_dossiers = (
        dossiers() if dossiers else load_dossiers(spark, records, missing_dates)
    )
    reports_df = build_report_for_dates(
        batch_dossiers, missing_dates, records.today, fan_out, labels
    )
    with Scratch(spark) as scratch:
        staged_df = scratch.table(reports_df, partition_by=AS_OF)

        def export_partition(day: date) -> None:
            write_report_for_date(
                staged_df.filter(F.col(AS_OF) == date_literal(day)),
                root,
                day,
                *export_args,
            )

        run_concurrently(spark, export_partition, missing_dates)
    return missing_dates


def get_report_dates(
    records: Records, first_month: DateLike | None, last_month: DateLike | None
) -> list[date]:
    """Return the month-end dates for a range of months, by default the last twelve."""
    last_date = records.report_date(last_month)
    return month_ends(
        month_end(last_date, -11) if first_month is None else to_date(first_month),
        last_date,
    )


def write_report_for_date(
    report_df: DataFrame,
    root: str,
    day: date,
    file_format: str,
    settings: Mapping[str, object],
) -> None:
    """Write one date's report, with one output per facility.

    A single shuffle both distributes the replicated rows and groups the rows by facility.
    """
    expanded_df = repeat_rows(
        report_df.drop(AS_OF), "copies", grouped_by=FACILITY_COLUMN
    )
    export_by_group(
        expanded_df,
        FACILITY_COLUMN,
        root,
        day,
        file_format,
        settings=settings,
        is_grouped=True,
    )


def read_report_for_date(
    spark: SparkSession, root: str, day: date, file_format: str
) -> DataFrame:
    """Read the rows exported for one date, including the ``as_of`` column."""
    month_df = read_month_folder(spark, root, day, REPORT_SCHEMA, file_format)
    return month_df.filter(F.col(AS_OF) == date_literal(day))
