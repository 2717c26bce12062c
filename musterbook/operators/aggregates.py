"""Grouped counts and maxima."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import join_summary
from musterbook.operators.snapshots import filter_dates


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    where: Column | None = None,
) -> DataFrame:
    """Return the maximum ``value_col`` per key, considering only rows that match ``where``."""
    filtered_df = df if where is None else df.filter(where)
    return filtered_df.groupBy(*keys).agg(F.max(value_col).alias(name))


def count_per_key(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Return the row count per key."""
    # The filter is a no-op. It stops Spark from pruning the count column for one consumer of the
    # result but not another, which would prevent them from reusing the same scan and shuffle.
    return df.groupBy(*keys).agg(F.count("*").alias(name)).filter(F.col(name) > 0)


def count_month_to_date(
    df: DataFrame, keys: Sequence[str], date_col: str, as_of: date, name: str
) -> DataFrame:
    """Count rows per key from the first of the month through ``as_of``, omitting zero counts."""
    return count_per_key(
        filter_dates(df, date_col, as_of.replace(day=1), as_of), keys, name
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their ``row_count`` and number of ``distinct_rows``."""
    return (
        count_per_key(df, df.columns, "_copies")
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def count_distinct_linked(
    links: DataFrame,
    members: DataFrame,
    owner: str,
    group: str,
    member: str,
    flags: Sequence[str],
) -> DataFrame:
    """Count the distinct members linked to each owner through its groups.

    ``links`` has one row per ``owner`` and ``group``. ``members`` has one row per ``group`` and
    non-null ``member``, with the non-null boolean columns ``flags``. The result has one row per
    owner with at least one member and, for each flag, the number of members flagged in any group.

    A plain join would produce every owner-member pair of a large group. Instead, each owner uses
    the pre-aggregated counts of its largest group, and only its other groups are expanded to find
    the members that those counts miss.
    """
    group_counts = members.groupBy(group).agg(
        F.count("*").alias("_size"), *(F.count_if(flag).alias(flag) for flag in flags)
    )
    # Wrap the owner in a struct to make joins on it null-safe.
    owner_groups = links.select(F.struct(owner).alias("_owner"), group)
    largest_groups = (
        join_summary(owner_groups, group_counts, [group])
        .groupBy("_owner")
        .agg(
            F.max(F.struct("_size", F.col(group).alias("_largest"), *flags)).alias(
                "_top"
            )
        )
        .select("_owner", "_top.*")
    )
    other_members = (
        join_summary(
            owner_groups, largest_groups.select("_owner", "_largest"), ["_owner"]
        )
        .filter(F.col(group) != F.col("_largest"))
        .join(members, group)
        .groupBy("_owner", "_largest", member)
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
    )
    known_members = members.select(
        F.col(group).alias("_largest"),
        member,
        *(F.col(f).alias(f"_known_{f}") for f in flags),
    )
    extra_counts = other_members.join(
        known_members, ["_largest", member], "left"
    ).select(
        "_owner",
        *(
            (F.col(f) & ~F.col(f"_known_{f}").eqNullSafe(True)).cast("long").alias(f)
            for f in flags
        ),
    )
    return (
        largest_groups.select("_owner", *flags)
        .union(extra_counts)
        .groupBy(F.col("_owner")[owner].alias(owner))
        .agg(*(F.sum(flag).alias(flag) for flag in flags))
    )
