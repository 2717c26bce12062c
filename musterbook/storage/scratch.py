"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from musterbook.storage import files
from musterbook.storage.bucketed import BucketedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="musterbook-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs called without an output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession) -> files.UniqueFolder:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return files.UniqueFolder(
        spark, f"{shared_folder(spark)}/intermediate", temporary=True
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a temporary Parquet table and return a scan of that table.

    This truncates the lineage, freezes values that depend on partitioning, and gives the optimizer
    accurate size statistics. The files are kept until the application exits.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark).path
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until the next garbage collection, and a multi-step job needs disk
    space for all its shuffles at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits.

    Only folders created by this instance are deleted. Use ``materialize`` for a result that must
    outlive the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[DataFrame, files.UniqueFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as a scratch table and return a scan of it."""
        folder = temporary_folder(self._spark)
        df.write.parquet(folder.path, "append", partition_by, compression="zstd")
        scratch_df = self._spark.read.schema(df.schema).parquet(folder.path)
        self._tables[scratch_df] = folder
        return scratch_df

    def sorted_table(
        self, df: DataFrame, key: str, buckets: int, order: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``table``, with one sorted file per bucket; such tables join without a shuffle."""
        folder = temporary_folder(self._spark)
        scratch_df = BucketedFolder.write(df, folder.path, key, buckets, order).read(
            self._spark
        )
        self._tables[scratch_df] = folder
        return scratch_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the given scratch tables before the block exits."""
        for df in dfs:
            self._tables.pop(df).remove()

    def clear(self, keep: Iterable[DataFrame] = ()) -> None:
        """Delete all scratch tables except those in ``keep``."""
        self.discard(*(self._tables.keys() - keep))
