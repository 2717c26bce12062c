"""Parquet tables that support atomic commits without a table-format plug-in."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.storage import files

Progress = int | str | None
Selection = Callable[[DataFrame], DataFrame]

# Compact a table's newest folders once it has this many folders.
MAX_FOLDERS = 16

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16

_TOMBSTONE = "_removed"
_AGE = "_age"
_BUCKET = "key_bucket"


class RowCountMismatch(RuntimeError):
    """Rows were lost or duplicated while writing a table."""


class Buckets(NamedTuple):
    """Bucketing spec that partitions a table's files by the hash of one column."""

    column: str
    count: int = MIN_BUCKETS

    @classmethod
    def for_rows(cls, column: str, expected_rows: int) -> Buckets:
        """Choose a bucket count that keeps buckets small when the table reaches ``expected_rows``.

        A batch reads at most one bucket per key, so its cost then doesn't grow with the table.
        """
        return cls(column, max(math.ceil(expected_rows / ROWS_PER_BUCKET), MIN_BUCKETS))


class StoredTable:
    """A table made of immutable Parquet folders and a commit log that lists the active ones.

    Every commit writes a new folder under ``data/`` and then publishes one entry under ``log/``.
    A job that fails in between leaves the table unchanged, and a DataFrame that was read earlier
    keeps its snapshot. ``upsert`` writes only the changed keys, so its cost scales with the batch
    and not the table; reads take each key from the newest folder that has it (merge-on-read).

    A commit can record the writer's high-water mark (``progress``), which lets a restarted job
    skip changes that are already applied. Only one job may write to a table at a time.

    ``schema``, ``key`` and ``buckets`` are needed only for a table that doesn't exist yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self.progress: Progress = None
        self._folders: list[str] = []
        self._own_folders: dict[str, files.UniqueFolder] = {}
        self.version, entry = files.read_latest_entry(spark, f"{path}/log")
        if entry:
            self.schema = StructType.fromJson(entry["schema"])
            self.key = entry["key"]
            if schema is not None and (schema.names, list(key)) != (
                self.schema.names,
                self.key,
            ):
                raise ValueError(
                    f"{path} holds a table with other columns or another key"
                )
            self.buckets = Buckets(*entry["buckets"]) if entry.get("buckets") else None
            self.progress = entry["progress"]
            self._folders = entry["folders"]
        elif schema is None:
            raise FileNotFoundError(f"there is no stored table at {path}")

    def has_reached(self, progress: int | str) -> bool:
        """Return whether a change with this or a later ``progress`` has been committed."""
        return self.progress is not None and self.progress >= progress

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those that match a row in ``among``.

        If the table has a key, ``among`` may contain only key columns. The filter runs before old
        versions are dropped, so looking up a small batch shuffles only the matches. If ``among``
        includes the bucket column, only the files of the matching buckets are read.
        """
        if not self._folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*nulls).filter(F.lit(False))
        latest_df = self._newest_versions(self._folders, self._selection(among))
        return latest_df.filter(F.col(_TOMBSTONE).isNull()).select(*self.schema.names)

    def read_buckets(self, among: DataFrame) -> DataFrame:
        """Read all current rows in the buckets of ``among``, for a downstream join to filter."""
        if not (self.buckets and self._folders):
            return self.read()
        bucket_rows = among.select(self._bucket()).distinct().collect()
        bucket_filter = F.col(_BUCKET).isin([bucket for (bucket,) in bucket_rows])
        latest_df = self._newest_versions(
            self._folders, lambda df: df.filter(bucket_filter)
        )
        return latest_df.filter(F.col(_TOMBSTONE).isNull()).select(*self.schema.names)

    def overwrite(
        self, df: DataFrame, progress: Progress = None, expected_rows: int | None = None
    ) -> None:
        """Replace all rows. If ``expected_rows`` is set, commit only when the row count matches."""
        folder = self._write(self._conformed(df))
        if expected_rows is not None:
            row_count = self._scan(folder).count()
            if row_count != expected_rows:
                raise RowCountMismatch(
                    f"{self.path}: wrote {row_count} of {expected_rows} rows"
                )
        self._publish([folder], progress)

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._add(self._conformed(df), progress)

    def upsert(
        self, df: DataFrame, progress: Progress = None, removed: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows of each key in ``df``; delete keys only in ``removed``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append or overwrite")
        changes_df = self._conformed(df)
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias(_TOMBSTONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(changes_df, progress)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, for a retention job to delete."""
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in self._folders
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete unused folders written by this instance, invalidating DataFrames read earlier."""
        for name in self._own_folders.keys() - self._folders:
            self._own_folders.pop(name).remove()

    def _add(self, df: DataFrame, progress: Progress) -> None:
        if len(self._folders) >= MAX_FOLDERS:
            self._merge_newest_folders()
        self._publish([*self._folders, self._write(df)], progress)

    def _merge_newest_folders(self) -> None:
        """Compact the newest folders into one.

        Old folders larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = [
            files.get_folder_size(self.spark, f"{self.path}/data/{name}")
            for name in self._folders
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted = self._write(
            self._newest_versions(self._folders[start:], self._selection(None))
        )
        self._publish([*self._folders[:start], compacted], None)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(df[field.name].cast(field.dataType) for field in self.schema)
        )

    def _bucket(self) -> Column:
        column, num_buckets = self.buckets
        return F.pmod(
            F.hash(F.col(column).cast(self.schema[column].dataType)), num_buckets
        )

    def _scan(self, folder: str) -> DataFrame:
        schema = StructType([*self.schema]).add(_TOMBSTONE, "boolean")
        if self.buckets:
            schema.add(_BUCKET, "integer")
        return self.spark.read.schema(schema).parquet(f"{self.path}/data/{folder}")

    def _selection(self, among: DataFrame | None) -> Selection:
        """Return a function that filters stored rows to those matching a row in ``among``."""
        if among is None:
            return lambda df: df
        bucket_filter = F.lit(True)
        if self.buckets and self.buckets.column in among.columns:
            bucket_rows = among.select(self._bucket()).distinct().collect()
            bucket_filter = F.col(_BUCKET).isin([bucket for (bucket,) in bucket_rows])
        lookup_df = among.toDF(*(f"_wanted_{name}" for name in among.columns))
        keys_match = [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in among.columns
        ]
        return lambda df: df.filter(bucket_filter).join(
            lookup_df, keys_match, "left_semi"
        )

    def _newest_versions(
        self, folders: Sequence[str], filter_rows: Selection
    ) -> DataFrame:
        """Return each key's rows or tombstone from the newest folder that contains the key."""
        if not self.key or len(folders) == 1:
            return filter_rows(reduce(DataFrame.union, map(self._scan, folders)))
        *delta_dfs, base_df = [
            filter_rows(self._scan(folder)).withColumn(_AGE, F.lit(age))
            for age, folder in enumerate(reversed(folders))
        ]
        changes_df = reduce(DataFrame.union, delta_dfs)
        min_age_df = changes_df.groupBy(
            *(F.col(name).alias(f"_changed_{name}") for name in self.key)
        ).agg(F.min(_AGE).alias("_newest"))
        keys_match = [
            F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in self.key
        ]
        is_superseded = [*keys_match, F.col(_AGE) > F.col("_newest")]
        return base_df.union(changes_df).join(min_age_df, is_superseded, "left_anti")

    def _write(self, df: DataFrame) -> str:
        folder = files.UniqueFolder(self.spark, f"{self.path}/data")
        self._own_folders[folder.name] = folder
        if self.buckets:
            df = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        df.write.parquet(folder.path, "append", _BUCKET if self.buckets else None)
        return folder.name

    def _publish(self, folders: list[str], progress: Progress) -> None:
        progress = self.progress if progress is None else progress
        entry = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "buckets": self.buckets,
            "progress": progress,
            "folders": folders,
        }
        files.publish_entry(self.spark, f"{self.path}/log", self.version + 1, entry)
        self.version, self._folders, self.progress = self.version + 1, folders, progress
