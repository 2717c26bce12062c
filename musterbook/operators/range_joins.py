"""Range joins between dated rows and date spans.

Joining on the key alone would compare all row pairs of a skewed key in a single task. These joins
bin dates into fixed-size blocks and add the block to the join key. A row is compared only with the
spans that overlap its block, and a skewed key is distributed over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions import date_literal
from musterbook.operators.joins import join_salted
from musterbook.operators.spans import START, STOP, span_covers

# A block has 2 ** BLOCK_BITS days. Larger blocks mean less span replication but more comparisons.
BLOCK_BITS = 9

_BLOCK = "_block"


def join_within(
    df: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join each row to the spans with the same key that contain its ``date_col``."""
    aliases = {key: f"_span_{key}" for key in (*keys, _BLOCK)}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    conditions.append(span_covers(F.col(date_col)))
    return (
        df.withColumn(_BLOCK, block_index(date_col))
        .join(_explode_to_blocks(spans).withColumnsRenamed(aliases), conditions, how)
        .drop(_BLOCK, *aliases.values())
    )


def events_since(
    base: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    anchor: str,
    date_col: str,
    as_of: date,
) -> DataFrame:
    """Join each base row to its key's events from its ``anchor`` date through ``as_of``."""
    cutoff = date_literal(as_of)
    spans = base.filter(F.col(anchor) <= cutoff).withColumns(
        {START: F.col(anchor), STOP: F.date_add(cutoff, 1)}
    )
    return join_within(
        events.filter(F.col(date_col) <= cutoff), spans, keys, date_col
    ).drop(START, STOP)


def intersect_spans(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salted: bool = False
) -> DataFrame:
    """Return the intersection of each overlapping pair of spans, with the other columns of both.

    Use ``salted`` when a key may have very many spans covering the same day on both sides.
    """
    left_blocks = _explode_to_blocks(left)
    right_blocks = _explode_to_blocks(right).withColumnsRenamed(
        {START: "_start", STOP: "_stop"}
    )
    on = [*keys, _BLOCK]
    return (
        (
            join_salted(left_blocks, right_blocks, on)
            if salted
            else left_blocks.join(right_blocks, on)
        )
        .withColumns({START: F.greatest(START, "_start"), STOP: F.least(STOP, "_stop")})
        .filter((F.col(START) < F.col(STOP)) & (block_index(START) == F.col(_BLOCK)))
        .drop(_BLOCK, "_start", "_stop")
    )


def count_events_within(
    spans: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str, weight: str
) -> DataFrame:
    """Add the total ``weight`` and latest ``date_col`` of the key's events within each span.

    Spans without events get 0 and null. Spans are never joined to individual events: each looks up
    the running total at its two endpoints, so the cost is linear however much the spans overlap.
    """
    endpoints = spans.select(
        *keys, F.explode(F.array(START, STOP)).alias(date_col), F.lit(0).alias(weight)
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        events.select(*keys, date_col, weight)
        .dropna()
        .union(endpoints.dropna())
        .groupBy(*keys, date_col)
        .agg(F.sum(weight).alias(weight))
        .select(
            *keys,
            F.col(date_col).alias("_end"),
            F.struct(
                F.coalesce(F.sum(weight).over(preceding), F.lit(0)).alias("total"),
                F.max(F.when(F.col(weight) > 0, F.col(date_col)))
                .over(preceding)
                .alias("last"),
            ).alias("_before"),
        )
    )
    start_totals = running_totals.withColumnsRenamed(
        {"_end": START, "_before": "_before_start"}
    )
    stop_totals = running_totals.withColumnsRenamed(
        {"_end": STOP, "_before": "_before_stop"}
    )
    span_total = F.coalesce(
        F.col("_before_stop.total") - F.col("_before_start.total"), F.lit(0)
    )
    return (
        spans.join(start_totals, [*keys, START], "left")
        .join(stop_totals, [*keys, STOP], "left")
        .select(
            *spans.columns,
            span_total.alias(weight),
            F.when(span_total > 0, F.col("_before_stop.last")).alias(date_col),
        )
    )


def block_index(day: Column | str) -> Column:
    """Return the index of the date block that contains ``day``."""
    return F.shiftright(F.unix_date(day), BLOCK_BITS)


def _explode_to_blocks(spans: DataFrame) -> DataFrame:
    blocks = F.sequence(block_index(START), block_index(F.date_sub(STOP, 1)))
    return spans.withColumn(_BLOCK, F.explode(blocks))
