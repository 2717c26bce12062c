"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.storage import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. The result is
    materialized so that task retries can't change it, and each partition is then offset by the
    row counts of the preceding ones. Only one row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return partitioned.withColumn(name, F.col(name) + offset).drop("_range")
