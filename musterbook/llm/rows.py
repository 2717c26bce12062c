"""Row keys, deterministic range partitioning into shards, and Arrow batch sizing."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_hash"]

MAX_SHARDS = 2**15
_SAMPLES_PER_SHARD = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_row_key(id_col: str = "doc_id", content_col: str = "text") -> list[Column]:
    """Build a non-null composite key that sorts by id and is equal only for duplicate rows.

    The id alone is not enough, because it may be null or shared by rows with different content.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("row_id"),
        F.xxhash64(id_col, content_col).alias("row_hash"),
    ]


@dataclass(frozen=True)
class RangeShards:
    """Deterministic range partitioning on the row key, into shards of roughly equal byte size.

    ``cuts`` holds the lower bound of every shard except the first. Spark's built-in range
    partitioner resamples on every run. These bounds depend only on the data, so a rerun writes the
    same shards regardless of the input partitioning or cluster.
    """

    cuts: list[dict[str, int]]

    @classmethod
    def plan(cls, df: DataFrame, row_size: Column, shard_bytes: int) -> RangeShards:
        """Compute shard bounds from a hash-based sample of keys, weighted by ``row_size``.

        The shard count is capped at ``MAX_SHARDS``; beyond that, shards exceed ``shard_bytes``.
        """
        priority = (F.pmod(F.xxhash64(*ROW_KEY), 2**52) / 2**52 / row_size).alias("lot")
        candidates = df.select(*ROW_KEY, priority).filter(
            F.col("lot") < _SAMPLES_PER_SHARD / shard_bytes
        )
        sample = (
            candidates.distinct()
            .orderBy("lot")
            .limit(MAX_SHARDS * _SAMPLES_PER_SHARD)
            .toArrow()
        )
        keys = sample.select(ROW_KEY).sort_by([(name, "ascending") for name in ROW_KEY])
        return cls(
            keys.take(np.arange(0, len(keys), _SAMPLES_PER_SHARD)[1:]).to_pylist()
        )

    def sort(self, df: DataFrame, *secondary_cols: str) -> DataFrame:
        """Add ``shard``, repartition by it, and sort each shard by key, then ``secondary_cols``."""
        bounds = F.from_json(
            F.lit(json.dumps(self.cuts)), "array<struct<row_id:long,row_hash:long>>"
        )

        def binary_search_step(shard: Column, step: Column) -> Column:
            reached_bound = F.get(bounds, shard + step - 1) <= F.struct(*ROW_KEY)
            return F.when(reached_bound, shard + step).otherwise(shard)

        steps = [2**power for power in range(len(self.cuts).bit_length(), -1, -1)]
        return (
            df.withColumn(
                "shard", F.aggregate(F.lit(steps), F.lit(0), binary_search_step)
            )
            .repartitionById(len(self.cuts) + 1, F.col("shard"))
            .sortWithinPartitions(*ROW_KEY, *secondary_cols)
        )


@contextmanager
def small_batches(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python by actions run within the context.

    Both the JVM and the Python worker retain buffers of that size.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``batch_bytes`` of ``column`` each, regardless of input batching."""
    pending, bytes_seen = [], 0
    for batch in batches:
        cumulative_bytes = bytes_seen + np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        split_points = (
            np.flatnonzero(
                np.diff(
                    cumulative_bytes // batch_bytes, prepend=bytes_seen // batch_bytes
                )
            )
            + 1
        )
        for start, stop in pairwise([0, *split_points]):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
        pending.append(batch[split_points.max(initial=0) :])
        bytes_seen = cumulative_bytes.max(initial=bytes_seen)
    if any(map(len, pending)):
        yield pa.concat_batches(pending)
