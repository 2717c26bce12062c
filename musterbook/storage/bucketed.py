"""Parquet folders bucketed by a key, so Spark can join and group on that key without a shuffle.

Spark tracks bucketing only in its catalog. A folder is registered as an external table just long
enough to write or open it, so any session can use it and no catalog entries are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketedFolder:
    """Metadata needed to read a bucketed folder; ``columns`` is its schema as DDL."""

    path: str
    columns: str
    key: str
    buckets: int
    order: Sequence[str]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        key: str,
        buckets: int,
        order: Sequence[str] = (),
        is_dealt: bool = False,
    ) -> BucketedFolder:
        """Write a new folder with one file per bucket, sorted by ``order`` (default: the key).

        Set ``is_dealt`` to skip the shuffle when each partition already holds one bucket. If the
        partitioning doesn't match, the only effect is more output files.
        """
        folder = cls(
            path, df.schema.toNullable().toDDL(), key, buckets, list(order or [key])
        )
        partitioned_df = df if is_dealt else df.repartition(buckets, key)
        writer = partitioned_df.write.bucketBy(buckets, key).sortBy(*folder.order)
        with _temporary_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        return folder

    @classmethod
    def described(cls, metadata: Mapping[str, Any], parent: str) -> BucketedFolder:
        """Restore a folder from ``describe`` metadata, under the qualified path ``parent``."""
        return cls(**{**metadata, "path": f"{parent}/{metadata['path']}"})

    def describe(self) -> dict[str, Any]:
        """Return JSON-serializable metadata, with a relative path so the parent can be moved."""
        return {**asdict(self), "path": self.path.rpartition("/")[2]}

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a scan that exposes the bucketing to the optimizer."""
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.columns}) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({', '.join(self.order)})"
                f" INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its files."""
    table_name = f"musterbook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
