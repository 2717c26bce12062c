"""Shared streaming helpers for reading feeds and processing each micro-batch exactly once.

Records can arrive months late and must still be counted, so these jobs do not use watermarks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.operators import roughly_restrict
from musterbook.session import estimate_partition_count, shuffling_into
from musterbook.sources import declared_schema
from musterbook.storage import Scratch, StoredTable, files


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the source table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table_name))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(input_dir)


def deduplicate_with_counts(
    batch_df: DataFrame, history_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Deduplicate a batch into a scratch table, adding a ``copies`` count and an ``is_new`` flag.

    A row is new if it is not in ``history_df``. If ``history_df`` also has ``copies``, the counts
    are summed. History comes from a stored table because streaming state would retain every row
    indefinitely in a fixed number of partitions. Duplicates are aggregated before the shuffle, and
    history is prefiltered so that a small batch shuffles few non-matching rows.
    """
    columns = batch_df.columns
    incoming_df = batch_df.withColumns({"copies": F.lit(1), "arrived": F.lit(True)})
    candidates_df = roughly_restrict(history_df, batch_df, columns).withColumn(
        "arrived", F.lit(False)
    )
    counts_df = (
        incoming_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            F.sum("copies").alias("copies"),
            F.bool_and("arrived").alias("is_new"),
            F.bool_or("arrived").alias("arrived"),
        )
    )
    with shuffling_into(
        batch_df.sparkSession, estimate_partition_count(batch_df, history_df)
    ):
        return scratch.table(counts_df.filter("arrived").drop("arrived"))


def get_checkpoint_path(table: StoredTable, *related_tables: StoredTable) -> str:
    """Return the checkpoint path for the query that writes to ``table``.

    Raises ``RuntimeError`` if any table has recorded progress but the checkpoint is missing,
    because batch IDs are only meaningful within their checkpoint.
    """
    checkpoint = f"{table.path}/checkpoint"
    for sink in (table, *related_tables):
        if sink.progress is not None and not files.exists(table.spark, checkpoint):
            raise RuntimeError(
                f"{sink.path} has rows but no checkpoint; rebuild it in a new place"
            )
    return checkpoint


def start_foreach_batch_query(
    updates_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` once per micro-batch.

    ``process_batch`` must finish by committing to ``table`` with the batch ID as its progress, so
    that batches replayed after a restart can be skipped. The query runs every ``trigger_interval``
    (e.g. ``"5 minutes"``). Without an interval, it processes all available data and stops.
    """
    checkpoint = get_checkpoint_path(table)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # A replayed batch must still be evaluated for Spark to commit its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        updates_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
        .start()
    )
