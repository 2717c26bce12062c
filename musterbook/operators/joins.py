"""Equi-joins for assembling wide tables.

Input tables never get a broadcast hint. Spark broadcasts a side when it is small enough and
shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.session import get_shuffle_partitions

# Maximum number of copies of a row that repeat_rows generates per chunk.
COPIES_PER_CHUNK = 256

# Target number of rows per salt bucket in join_salted.
ROWS_PER_SALT = 500

# Maximum number of hash slots in the broadcast table of skewed keys, regardless of input size.
SALT_SLOTS = 2**17

# Row count above which split_by_load treats a key as skewed.
HEAVY_ROWS = 1500


def decode(df: DataFrame, *lookups: tuple[DataFrame, str]) -> DataFrame:
    """Inner-join a sequence of lookup tables, each given with its code column.

    Rows with a null or unknown code are dropped. Lookup rows are deduplicated, but a code with
    several distinct descriptions produces one row per description.
    """
    for lookup, code_col in lookups:
        df = df.join(lookup.distinct(), code_col)
    return df


def enrich(
    base: DataFrame, tables: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join each table on whichever ``keys`` it contains, producing one row per match."""
    for table in tables:
        join_keys = [key for key in keys if key in table.columns]
        if not join_keys:
            raise ValueError(
                f"a table with the columns {table.columns} has none of {list(keys)}"
            )
        base = base.join(table, join_keys, "left")
    return base


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, letting Spark split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, and would skip the
    shuffle of the summary because it is already partitioned by the keys. Wrapping the keys in a
    no-op expression forces that small shuffle.
    """
    unpartitioned = summary.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(unpartitioned, list(keys), how)


def restrict_to(df: DataFrame, cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``cohort``, preserving duplicates in ``df``."""
    cohort_keys = cohort.select(*keys).distinct()
    return join_summary(df, cohort_keys, keys, "left_semi").select(*df.columns)


def roughly_restrict(
    df: DataFrame, cohort: DataFrame, keys: Sequence[str], slots: int = 2**16
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter on the keys of ``cohort``, without shuffling ``df``.

    The filter is a broadcast table of at most ``slots`` 64-bit words and reduces the data that a
    later step shuffles. False positives remain, and with more keys than bits the filter saturates
    and keeps every row.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(cohort.schema[key].dataType) for key in keys)
    )
    slot = F.pmod(F.shiftright(key_hash, 6), slots)
    bit = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    by_slot = cohort.withColumn("_slot", slot).groupBy("_slot")
    bloom = F.broadcast(by_slot.agg(F.zeroifnull(bitmask).alias("_bits")))
    return df.join(
        bloom, (slot == F.col("_slot")) & (F.getbit("_bits", bit) == 1), "left_semi"
    )


def flag_exists(
    base: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key occurs in ``other``."""
    other_keys = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return join_summary(base, other_keys, keys, "left").withColumn(
        name, F.col(name).isNotNull()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join with salting to distribute keys that are skewed in ``right`` across tasks.

    Spark can't split the right side of a left join by itself, nor a key whose inputs are small
    but whose output is large. The right rows of a skewed key are salted with a hash of their
    values, and its left rows are replicated per salt. Salt counts are broadcast in a bounded hash
    table, where all keys in a slot use the count required by the slot's largest key.
    """
    join_keys = list(keys)
    typed_keys = [F.col(key).try_cast(right.schema[key].dataType) for key in join_keys]
    slot = F.pmod(F.xxhash64(*typed_keys), SALT_SLOTS)
    max_salts = F.lit(4 * get_shuffle_partitions(left.sparkSession))
    required_salts = F.least(F.ceil(F.count("*") / ROWS_PER_SALT), max_salts)
    key_stats = (
        right.groupBy(*join_keys)
        .agg(required_salts.alias("_parts"))
        .withColumn("_slot", slot)
    )
    slot_salts = F.max("_parts").alias("_salts")
    skewed_slots = F.broadcast(
        key_stats.filter("_parts > 1").groupBy("_slot").agg(slot_salts)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_slot", slot).join(
            skewed_slots, "_slot", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    replicated_left = add_salt(left, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), num_salts))
    if how == "inner":
        return replicated_left.join(salted_right, [*join_keys, "_salt"]).drop("_salt")
    # Only the salt 0 replica may be kept unmatched, so marker rows flag keys that match under any
    # salt. The filter is a no-op; referencing both counts lets Spark reuse their shuffles.
    salted_keys = key_stats.join(skewed_slots, "_slot").filter(
        F.col("_parts") <= num_salts
    )
    match_markers = salted_keys.select(*join_keys, F.lit(0).alias("_salt"))
    right_with_markers = salted_right.withColumn("_is_row", F.lit(True)).unionByName(
        match_markers.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    return (
        replicated_left.join(right_with_markers, [*join_keys, "_salt"], "left")
        .filter(F.coalesce("_is_row", F.col("_salt") == 0))
        .drop("_salt", "_is_row")
    )


def split_by_load(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of keys that fit in a single task and the rows of skewed keys.

    As in ``join_salted``, a key that shares a hash slot with a skewed key also counts as skewed.
    """
    slot = F.pmod(F.xxhash64(*keys), SALT_SLOTS)
    counts = df.groupBy(slot.alias("_slot"), *keys).count()
    skewed_slots = F.broadcast(
        counts.filter(F.col("count") > HEAVY_ROWS).select("_slot").distinct()
    )
    same_slot = slot == F.col("_slot")
    return df.join(skewed_slots, same_slot, "left_anti"), df.join(
        skewed_slots, same_slot, "left_semi"
    )


def repeat_rows(df: DataFrame, copies: str, grouped_by: str | None = None) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    Large counts are split into chunks that are distributed across tasks. The partition count is
    fixed, as Spark would otherwise coalesce partitions based on their size before the explode.
    With ``grouped_by``, the shuffle rebalances on that column instead, colocating rows with the
    same value while letting Spark split large groups.
    """
    count = F.col(copies).cast("long")
    offsets = F.sequence(F.lit(0).cast("long"), count - 1, F.lit(COPIES_PER_CHUNK))
    chunks = df.filter(count > 0).withColumn("_offset", F.explode(offsets))
    if grouped_by is None:
        chunks = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    else:
        chunks = chunks.hint("rebalance", grouped_by)
    chunk_size = F.least(count - F.col("_offset"), F.lit(COPIES_PER_CHUNK)).cast("int")
    exploded = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return exploded.drop(copies, "_offset", "_copy")
