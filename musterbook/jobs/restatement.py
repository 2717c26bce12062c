"""Detect exported reports made stale by late-arriving records, and restate them.

Records can arrive weeks or months late, so a report that was correct when exported may no longer
be. Re-exporting every month would send new files to all facilities and overwrite what was
originally reported. Instead, the exports are reconciled against the source, and only outputs that
differ are written, to a separate folder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.functions import date_literal, first_that_applies
from musterbook.jobs.month_end import (
    read_report_for_date,
    get_report_dates,
    write_report_for_date,
)
from musterbook.operators import AS_OF
from musterbook.plans.codes import STANDARD_LABELS, Labels
from musterbook.plans.dossiers import prepare_shared_dossiers
from musterbook.plans.report import (
    FACILITY_COLUMN,
    REPORT_SCHEMA,
    build_report_for_dates,
)
from musterbook.session import run_concurrently
from musterbook.sources import PERSON, Source, open_records
from musterbook.storage import Scratch, StoredTable, files, is_exported, materialize

log = logging.getLogger(__name__)

# The stored table that lists a restatement's outputs and serves as its completion marker.
AUDIT_TABLE = "audit"

_OUTPUT_KEY = [AS_OF, FACILITY_COLUMN]


def audit_exports(
    spark: SparkSession,
    source: Source,
    root: str,
    first_month: DateLike | None = None,
    last_month: DateLike | None = None,
    *,
    restate_to: str | None = None,
    fan_out: bool = True,
    labels: Labels = STANDARD_LABELS,
    file_format: str = "parquet",
) -> DataFrame:
    """Reconcile the exports under ``root``, by default the last twelve months, against the source.

    Returns one row per ``as_of`` and facility, with the totals ``rows_exported`` and ``rows_now``,
    the diff counts ``rows_withdrawn``, ``rows_added`` and ``people_changed``, and a ``status``:

    - ``current``: the rows match, including duplicate counts.
    - ``stale``: at least one row differs.
    - ``missing``: it has rows now but wasn't exported. This includes partially written months.
    - ``obsolete``: it was exported, but the source now shows nobody held at that facility.

    If ``restate_to`` is given, it must be a new or empty folder. Stale and missing outputs are
    written there in full, in the same layout as ``root``. The audit result is written last, as the
    stored table ``audit``, so a folder without it indicates an interrupted run. Nothing under
    ``root`` is modified. Raises an error if a month was exported with a different file format or
    settings, although the source's ``today`` may be later than the export's.
    """
    if restate_to is not None and files.list_names(spark, restate_to):
        raise FileExistsError(
            f"{restate_to} isn't empty; each restatement needs its own folder"
        )
    records = open_records(spark, source)
    days = get_report_dates(records, first_month, last_month)
    settings = {"fan_out": fan_out, "labels": labels}
    exported_dates = [
        day for day in days if is_exported(spark, root, day, file_format, settings)
    ]
    exported_dfs = [
        read_report_for_date(spark, root, day, file_format) for day in exported_dates
    ]
    with Scratch(spark) as scratch:
        dossiers = prepare_shared_dossiers(spark, records, scratch, days, one_pass=True)
        reports_df = build_report_for_dates(
            dossiers, days, records.today, fan_out, labels
        )
        current_df = scratch.table(
            reports_df.dropna(subset=FACILITY_COLUMN), partition_by=AS_OF
        )
        audit_df = materialize(_diff_outputs(exported_dfs, current_df))
        if restate_to is not None:
            _restate_outputs(
                audit_df,
                current_df,
                restate_to,
                file_format,
                {**settings, "restated_on": records.today},
            )
    return audit_df


def _diff_outputs(
    exported_dfs: Iterable[DataFrame], current_df: DataFrame
) -> DataFrame:
    """Compare exported and current rows by value, and summarize the differences per output.

    Duplicate counts are partially aggregated before each shuffle.
    """
    tagged_dfs = [
        current_df.withColumn("exported", F.lit(0)),
        *(
            df.withColumns({"copies": F.lit(0), "exported": F.lit(1)})
            for df in exported_dfs
        ),
    ]
    row_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(AS_OF, *REPORT_SCHEMA.names)
        .agg(F.sum("exported").alias("exported"), F.sum("copies").alias("copies"))
    )
    count_delta = F.col("copies") - F.col("exported")
    status_rules = {
        "missing": F.col("rows_exported") == 0,
        "obsolete": F.col("rows_now") == 0,
        "stale": F.col("people_changed") > 0,
    }
    return (
        row_counts.groupBy(*_OUTPUT_KEY)
        .agg(
            F.sum("exported").alias("rows_exported"),
            F.sum("copies").alias("rows_now"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("rows_withdrawn"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("rows_added"),
            F.count_distinct(F.when(count_delta != 0, F.col(PERSON))).alias(
                "people_changed"
            ),
        )
        .withColumn("status", first_that_applies(status_rules, default="current"))
    )


def _restate_outputs(
    audit_df: DataFrame,
    current_df: DataFrame,
    folder: str,
    file_format: str,
    settings: dict[str, object],
) -> None:
    spark = audit_df.sparkSession
    keys_to_restate = audit_df.filter(F.col("status").isin("stale", "missing")).select(
        *_OUTPUT_KEY
    )
    corrected_df = current_df.join(keys_to_restate, _OUTPUT_KEY, "left_semi").select(
        *current_df.columns
    )
    days = sorted(day for (day,) in keys_to_restate.select(AS_OF).distinct().collect())

    def write_partition(day: date) -> None:
        partition_df = corrected_df.filter(F.col(AS_OF) == date_literal(day))
        write_report_for_date(partition_df, folder, day, file_format, settings)

    run_concurrently(spark, write_partition, days)
    StoredTable(spark, f"{folder}/{AUDIT_TABLE}", audit_df.schema).overwrite(audit_df)
    log.info("restated outputs of %d months in %s", len(days), folder)
