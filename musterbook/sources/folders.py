"""Sources that Spark reads directly: extract files, landed copies and catalog tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.dates import DateLike
from musterbook.sources.schemas import SCHEMAS, MissingTable, SourceError
from musterbook.storage import StoredTable, files

# An extract may pack related tables into one file, where rec_type identifies each row's table.
PACKED_FILES = {
    "person_records": ("ofndr", "ofndr_name", "ofndr_dob"),
    "seg_records": ("ad_seg", "ad_seg_typ"),
    "parole_records": ("parole_eligibility_tracking", "parole_eligibility_dates"),
    "code_records": (
        "body_loc_cd",
        "ad_seg_typ_cd",
        "clfn_cstdy_lvl_cd",
        "wrk_assign_slot",
        "pos_loc_cd",
        "job_title",
    ),
}

_PACKED_FILE_BY_TABLE = {
    table: name for name, tables in PACKED_FILES.items() for table in tables
}


@dataclass(frozen=True)
class Extract:
    """A folder of ``<table>.parquet`` files or folders, extracted from the database on ``today``.

    A table without a file of its own is read from its packed file.
    """

    folder: str
    today: DateLike

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """Return a function that reads a source table by name, opening each file only once."""

        @cache
        def read_file(name: str) -> DataFrame | None:
            path = f"{self.folder}/{name}.parquet"
            return _read_parquet(spark, path) if files.exists(spark, path) else None

        def read_table(table: str) -> DataFrame:
            if (df := read_file(table)) is not None:
                return df
            packed_file = _PACKED_FILE_BY_TABLE.get(table)
            if packed_file is None or (df := read_file(packed_file)) is None:
                expected = " or ".join(
                    f"{name}.parquet" for name in (table, packed_file) if name
                )
                raise MissingTable(
                    f"source table {table} is missing: no {expected} in {self.folder}"
                )
            if "rec_type" not in df.columns:
                raise SourceError(
                    f"{packed_file}.parquet in {self.folder} lacks the column rec_type"
                )
            all_columns = {
                name for member in PACKED_FILES[packed_file] for name in SCHEMAS[member]
            }
            table_df = df.filter(F.col("rec_type") == table)
            return table_df.drop("rec_type", *all_columns.difference(SCHEMAS[table]))

        return read_table


@dataclass(frozen=True)
class Landed:
    """Source tables copied under ``root`` by ``land_source_tables``, current as of ``today``."""

    root: str
    today: DateLike

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """Return a function that reads a source table by name."""

        def read_table(table: str) -> DataFrame:
            try:
                return StoredTable(spark, f"{self.root}/{table}").read()
            except FileNotFoundError:
                raise MissingTable(
                    f"source table {table} is missing from {self.root}"
                ) from None

        return read_table


@dataclass(frozen=True)
class Catalog:
    """Source tables registered under their original names in a Spark catalog namespace."""

    namespace: str
    today: DateLike = field(default_factory=date.today)

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """Return a function that reads a source table by name."""

        def read_table(table: str) -> DataFrame:
            qualified_name = f"{self.namespace}.{table}"
            if not spark.catalog.tableExists(qualified_name):
                raise MissingTable(
                    f"source table {table} is missing from {self.namespace}"
                )
            return spark.table(qualified_name)

        return read_table


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, reusing an unchanged file's cached schema since inference runs a Spark job."""
    stamp = files.get_file_signature(spark, path)
    reader = (
        spark.read.schema(_infer_parquet_schema(spark, path, stamp))
        if stamp
        else spark.read
    )
    return reader.parquet(path)


@lru_cache(maxsize=256)
def _infer_parquet_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema
