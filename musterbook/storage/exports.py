"""Date-partitioned exports with one output per group.

The layout is ``<root>/March-2022/as_of=2022-03-31/output=<name>/part-*``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from musterbook.dates import month_folder
from musterbook.storage import files

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    # Null is written as an empty field and an empty string as "". The reader only distinguishes
    # them when nullValue is set to a different sentinel.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\N{OBJECT REPLACEMENT CHARACTER}",
    },
}

EXPORT_FORMATS = tuple(_WRITE_OPTIONS)

_OUTPUT = "output"
_STATUS_FILE = "_STATUS"
_COMPLETE = "complete"


def output_name(label: Column) -> Column:
    """Convert a label to a readable folder name that is valid and unique on every file system.

    The hash suffix distinguishes labels that differ only in case, punctuation or accents.
    """
    slug = F.substring(F.regexp_replace(label, "[^A-Za-z0-9]+", "_"), 1, 80)
    return F.concat_ws("-", slug, F.substring(F.sha2(label, 256), 1, 16))


def export_by_group(
    df: DataFrame,
    column: str,
    root: str,
    as_of: date,
    file_format: str = "parquet",
    *,
    settings: Mapping[str, object] | None = None,
    is_grouped: bool = False,
) -> None:
    """Write one output partition with all columns for each non-null value of ``column``.

    Only partitions with the same date and value are overwritten, so a date's format can't change.
    Spark writes to a staging directory first, so retrying an interrupted export leaves no partial
    or duplicate rows. A large group is written by several tasks. Set ``is_grouped`` if ``df`` is
    already partitioned by ``column``. The ``settings`` that produced it go in the status file.
    """
    _check_format(file_format)
    spark = df.sparkSession
    folder = _dated_folder(root, as_of)
    _check_settings_match(_read_status(spark, folder), folder, {"format": file_format})
    status = _build_export_metadata(file_format, settings)
    files.write_text(spark, f"{folder}/{_STATUS_FILE}", json.dumps(status))
    non_null_df = df.filter(F.col(column).isNotNull())
    (
        (non_null_df if is_grouped else non_null_df.hint("rebalance", column))
        .withColumn(_OUTPUT, output_name(F.col(column).cast("string")))
        .write.partitionBy(_OUTPUT)
        .options(partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[file_format])
        .save(folder, format=file_format, mode="overwrite")
    )
    files.write_text(
        spark, f"{folder}/{_STATUS_FILE}", json.dumps({**status, _COMPLETE: True})
    )


def is_exported(
    spark: SparkSession,
    root: str,
    as_of: date,
    file_format: str = "parquet",
    settings: Mapping[str, object] | None = None,
) -> bool:
    """Return whether the latest export for this date completed.

    Raises ``ValueError`` if it completed with a different format or different settings.
    """
    folder = _dated_folder(root, as_of)
    status = _read_status(spark, folder)
    if _COMPLETE in status:
        _check_settings_match(
            status, folder, _build_export_metadata(file_format, settings)
        )
    return _COMPLETE in status


def read_month_folder(
    spark: SparkSession,
    root: str,
    month: date,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all exports for the given month, with ``as_of`` followed by the ``schema`` columns."""
    _check_format(file_format)
    return (
        spark.read.schema(StructType([*schema, StructField("as_of", DateType())]))
        .options(**_READ_OPTIONS[file_format])
        .load(f"{root}/{month_folder(month)}", format=file_format)
        .select("as_of", *schema.names)
    )


def _dated_folder(root: str, as_of: date) -> str:
    return f"{root}/{month_folder(as_of)}/as_of={as_of.isoformat()}"


def _build_export_metadata(
    file_format: str, settings: Mapping[str, object] | None
) -> dict[str, str]:
    return {
        "format": file_format,
        **{name: str(value) for name, value in (settings or {}).items()},
    }


def _read_status(spark: SparkSession, folder: str) -> dict[str, object]:
    """Return the latest export's status, or ``{}`` if the file is missing or partially written."""
    if files.exists(spark, f"{folder}/{_STATUS_FILE}"):
        with suppress(json.JSONDecodeError):
            return json.loads(files.read_text(spark, f"{folder}/{_STATUS_FILE}"))
    return {}


def _check_settings_match(
    status: Mapping[str, object], folder: str, expected: Mapping[str, str]
) -> None:
    for name, value in expected.items():
        if status and status.get(name) != value:
            raise ValueError(
                f"{folder} was exported with {name} {status.get(name)}, not {value};"
                " use the same setting or another root"
            )


def _check_format(file_format: str) -> None:
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"unknown export format {file_format!r}; choose from {EXPORT_FORMATS}"
        )
