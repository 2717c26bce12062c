"""Select the top-ranked or latest rows per key.

These operators all reduce rows on the map side, so a skewed key shuffles little more than one
candidate per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.aggregates import max_per_key
from musterbook.operators.joins import join_null_safe


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key by ascending ``order_by``, nulls first in each term."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def pick_preferred(
    df: DataFrame, keys: Sequence[str], prefer: Column, order_by: Column
) -> DataFrame:
    """Deduplicate to one row per key, favoring rows matching ``prefer``, then lowest ``order_by``.

    ``order_by`` must not be null; use a struct for multiple or nullable terms. If only numbers,
    dates and booleans are involved, Spark uses hash aggregation instead of sorting.
    """

    def pick_value(name: str) -> Column:
        preferred_value = F.min_by(name, F.when(prefer, order_by))
        return F.when(F.bool_or(prefer), preferred_value).otherwise(
            F.min_by(name, order_by)
        )

    aggregates = [
        pick_value(name).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def latest_with_ties(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all rows tied for the highest ``order_by`` per key; nulls rank last and tie."""
    return top_with_ties(df, keys, order_by, 1, "_rank").drop("_rank")


def top_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: str, max_rank: int, name: str
) -> DataFrame:
    """Return the rows ranked at most ``max_rank`` within their key by descending ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(F.desc(order_by))
    # Spark pushes the limit below the shuffle only when the filter is on the uncast rank column.
    ranked = df.withColumn(name, F.rank().over(window)).filter(F.col(name) <= max_rank)
    return ranked.withColumn(name, F.col(name).cast("long"))


def partition_max(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the maximum ``value_col`` of each key to all of its rows.

    Uses a join rather than a window, because Spark can split a skewed key in a join.
    """
    return join_null_safe(df, max_per_key(df, keys, value_col, name), keys)


def latest_version_rows(
    df: DataFrame, keys: Sequence[str], version_col: str, condition: Column
) -> DataFrame:
    """Return all rows of each key's highest version in which any row matches ``condition``."""
    latest = max_per_key(
        df.dropna(subset=version_col), keys, version_col, version_col, where=condition
    )
    return join_null_safe(df, latest, [*keys, version_col], "left_semi")
