"""Set operations on date spans.

A span is a row with the date columns ``start`` and ``stop``. It covers the half-open interval
``start <= day < stop`` and is never empty.

Before any window function runs, spans are pre-aggregated to one row per key and day with a
map-side combine. The size of a window partition is therefore bounded by the number of distinct
dates, regardless of how many rows its key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions import date_literal, days_between

START = "start"
STOP = "stop"
RUN = "run"


def covered_spans(
    df: DataFrame, start: str, end: str, until: date, since: date | None = None
) -> DataFrame:
    """Convert history rows to spans clipped to ``since`` (inclusive) and ``until`` (exclusive).

    A null end is treated as open-ended. Rows that cover no day in the range are dropped.
    """
    span_start = F.col(start)
    span_stop = F.least(end, date_literal(until))
    in_range = span_start < date_literal(until)
    if since is not None:
        in_range &= F.col(end).isNull() | (F.col(end) > date_literal(since))
        span_start = F.greatest(span_start, date_literal(since))
    other_cols = [name for name in df.columns if name not in (start, end)]
    spans = df.filter(in_range).select(
        *other_cols, span_start.alias(START), span_stop.alias(STOP)
    )
    return spans.filter(F.col(START) < F.col(STOP))


def span_days() -> Column:
    """Return the length of a span in days."""
    return days_between(START, STOP)


def span_covers(day: Column) -> Column:
    """Return a predicate for whether a span contains ``day``."""
    return (F.col(START) <= day) & (day < F.col(STOP))


def mark_runs(
    spans: DataFrame,
    keys: Sequence[str],
    detail: Sequence[str] = (),
    carried: Sequence[Column] = (),
    gap: int = 0,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Label spans with the start date of their contiguous ``run`` (gaps and islands).

    Spans are first reduced to one row per key, ``detail`` and start; ``carried`` lists additional
    aggregates to compute in that step. A span continues a run if at most ``gap`` uncovered days
    precede it; with -1 it must overlap the run. ``partition_by`` can name a subset of the keys to
    pre-partition the output for a join on them. The remaining keys and ``detail`` should have low
    cardinality.
    """
    longest_spans = spans.groupBy(*keys, *detail, START).agg(
        F.max(STOP).alias(STOP), *carried
    )
    if partition_by:
        longest_spans = longest_spans.repartition(*partition_by)
    window = Window.partitionBy(*keys).orderBy(START, *detail)
    prev_max_stop = F.max(STOP).over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(F.datediff(START, prev_max_stop) <= gap, None).otherwise(
        F.col(START)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return longest_spans.withColumn(RUN, run_start).withColumn(
        RUN, F.max(RUN).over(running_window)
    )


def summarize_runs(
    marked_spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Collapse the output of ``mark_runs`` to one span per run, with the given aggregates."""
    runs = marked_spans.groupBy(*keys, RUN).agg(F.max(STOP).alias(STOP), *aggregates)
    return runs.withColumnRenamed(RUN, START)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Merge the overlapping and adjacent spans of each key into maximal runs."""
    return summarize_runs(mark_runs(spans, keys, partition_by=partition_by), keys)


def span_edges(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit two rows per span: a ``step`` of +1 on its start ``day`` and -1 on its stop ``day``."""
    endpoints = F.array(
        F.struct(F.col(START).alias("day"), F.lit(1).alias("step")),
        F.struct(F.col(STOP).alias("day"), F.lit(-1).alias("step")),
    )
    return spans.select(*keys, F.inline(endpoints))


def count_cover(spans: DataFrame, keys: Sequence[str], **counted: Column) -> DataFrame:
    """Split each key's timeline at every span boundary and count the spans covering each segment.

    Each keyword argument names a count column and gives the condition for a span to be counted.
    Segments are contiguous from the key's first start to its last stop.
    """
    deltas = (
        span_edges(spans.withColumns(counted), [*keys, *counted])
        .groupBy(*keys, F.col("day").alias(START))
        .agg(
            *(
                F.sum(F.when(F.col(n), F.col("step")).otherwise(0)).alias(n)
                for n in counted
            )
        )
    )
    window = Window.partitionBy(*keys).orderBy(START)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        *keys,
        START,
        F.lead(START).over(window).alias(STOP),
        *(F.sum(name).over(running_window).alias(name) for name in counted),
    ).dropna(subset=STOP)


def subtract_spans(
    spans: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal runs of days covered by ``spans`` but not by ``exclusions``."""
    combined = spans.select(*keys, START, STOP, F.lit(True).alias("_keep")).union(
        exclusions.select(*keys, START, STOP, F.lit(False))
    )
    segments = count_cover(
        combined, keys, _kept=F.col("_keep"), _removed=~F.col("_keep")
    )
    return merge_spans(
        segments.filter((F.col("_kept") > 0) & (F.col("_removed") == 0)), keys
    )


def split_by_period(
    spans: DataFrame, unit: Literal["month", "year"], name: str
) -> DataFrame:
    """Split spans at month or year boundaries, adding the period's first day as column ``name``."""
    months = {"month": 1, "year": 12}[unit]
    last_day = F.date_sub(STOP, 1)
    month_diff = (
        (F.year(last_day) - F.year(name)) * 12 + F.month(last_day) - F.month(name)
    )
    return (
        spans.withColumn(name, F.trunc(START, unit))
        .withColumn(
            "_later", F.explode(F.sequence(F.lit(0), month_diff, F.lit(months)))
        )
        .withColumn(name, F.add_months(name, "_later"))
        .withColumns(
            {
                START: F.greatest(START, name),
                STOP: F.least(STOP, F.add_months(name, months)),
            }
        )
        .drop("_later")
    )
