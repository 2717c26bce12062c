"""Combine multiple histories, each of which may contain overlapping records, into one timeline.

The record with the latest start takes precedence, and an older one applies again when it ends.
This requires a stack, which window functions can't express, and a self-join would be quadratic
per key. Spark therefore pre-aggregates, partitions and sorts the records, and NumPy selects the
effective record within each task.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions import date_literal
from musterbook.operators.batches import (
    assign_group_ids,
    value_numbers,
    rebatch_by_group,
)
from musterbook.operators.joins import split_by_load
from musterbook.operators.range_joins import BLOCK_BITS, block_index
from musterbook.operators.spans import START, STOP

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = "_block"
_SINCE = "_since"


def overlay_histories(
    key: str,
    histories: Mapping[str, DataFrame],
    blocking_range: tuple[date, date],
    by_value: bool = False,
) -> DataFrame:
    """Split the days covered by the first history wherever any history's effective span changes.

    Each history holds spans with a value column of the same name as the history. Of the spans
    covering a day, the effective one has the latest start, then the lowest value, nulls first.
    Each output span has every history's effective value in ``<name>`` and that span's start in
    ``<name>_since``; both are null where no span applies. With ``by_value``, spans are split only
    where a value changes, and ``<name>_since`` comes from the first effective span. Null keys are
    treated as equal.

    A non-skewed key is resolved as a single group. A skewed key is split into date blocks that are
    resolved independently; days before or after ``blocking_range`` fall into its first or last
    block. Of the spans covering the same days of a block, only the highest-precedence one is
    shuffled, so a task's data for that key is bounded by the date range, not the row count.
    """
    min_block, max_block = (block_index(date_literal(day)) for day in blocking_range)

    def get_block(day: Column | str) -> Column:
        return F.least(F.greatest(block_index(day), min_block), max_block)

    def get_boundary(block_id: Column) -> Column:
        """Return a block's first day, or null at the outer boundaries to leave them unbounded."""
        is_interior = (min_block < block_id) & (block_id <= max_block)
        return F.when(
            is_interior, F.date_from_unix_date(F.shiftleft(block_id, BLOCK_BITS))
        )

    names, group_keys = list(histories), [key, _BLOCK]
    layers = (
        histories[name].select(key, START, STOP, name, F.lit(layer).alias("_layer"))
        for layer, name in enumerate(names)
    )
    spans = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layers)
    since_cols = {f"{name}_since": F.col(START) for name in names}
    schema = (
        spans.select(key, START, STOP, *names)
        .withColumns(since_cols)
        .schema.toNullable()
    )
    overlay = partial(_overlay_blocks, key, names, by_value)

    def resolve_blocks(blocks: DataFrame) -> DataFrame:
        return (
            blocks.repartition(*group_keys)
            .sortWithinPartitions(
                *group_keys, _SINCE, *(F.desc(name) for name in names)
            )
            .mapInArrow(
                lambda batches: map(overlay, rebatch_by_group(group_keys, batches)),
                schema,
            )
        )

    unskewed, skewed = split_by_load(spans, [key])
    clipped_start = F.greatest(START, get_boundary(F.col(_BLOCK))).alias(START)
    clipped_stop = F.least(STOP, get_boundary(F.col(_BLOCK) + 1)).alias(STOP)
    segments = resolve_blocks(
        skewed.withColumn(
            _BLOCK,
            F.explode(F.sequence(get_block(START), get_block(F.date_sub(STOP, 1)))),
        )
        .groupBy(*group_keys, "_layer", clipped_start, clipped_stop)
        .agg(F.min(F.struct((-F.unix_date(START)).alias(_SINCE), *names)).alias("best"))
        .select(*group_keys, "_layer", START, STOP, "best.*")
        .withColumn(_SINCE, F.date_from_unix_date(-F.col(_SINCE)))
    )
    at_boundary = (F.col(START) == get_boundary(get_block(START))) | (
        F.col(STOP) == get_boundary(get_block(STOP))
    )
    merged = _merge_across_blocks(
        segments, key, F.struct(*names, *([] if by_value else since_cols)), at_boundary
    )
    return resolve_blocks(
        unskewed.withColumns({_BLOCK: F.lit(0), _SINCE: F.col(START)})
    ).union(merged)


def _merge_across_blocks(
    segments: DataFrame, key: str, state: Column, at_boundary: Column
) -> DataFrame:
    """Merge adjacent segments that were split only by a block boundary.

    Only segments that touch a boundary share their key's window partition.
    """
    salt = F.when(at_boundary, None).otherwise(F.col(START))
    desc_window = Window.partitionBy(key, "_apart").orderBy(F.desc(START))
    start_state, stop_state = (
        F.struct(F.col(day).alias("day"), state.alias("state")) for day in (START, STOP)
    )
    is_last = ~stop_state.eqNullSafe(F.lag(start_state).over(desc_window))
    is_first = ~start_state.eqNullSafe(F.lead(stop_state).over(desc_window))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        segments.withColumn("_apart", salt)
        .withColumns({"_is_first": is_first, "_end": F.when(is_last, F.col(STOP))})
        .withColumn(STOP, F.min("_end").over(running_window))
        .filter("_is_first")
        .select(*segments.columns)
    )


def _overlay_blocks(
    key: str, names: list[str], by_value: bool, spans: pa.RecordBatch
) -> pa.RecordBatch:
    """Resolve overlapping spans in a batch of complete blocks.

    Spans are sorted by ascending precedence, so the highest row index is the effective span.
    """
    boundaries, start_idx, stop_idx = _build_boundary_index(key, spans)
    layers = spans["_layer"].to_numpy()
    effective_rows = {
        name: max_covering_row(
            np.flatnonzero(layers == layer), start_idx, stop_idx, len(boundaries)
        )
        for layer, name in enumerate(names)
    }
    row_indices = {
        name: pa.array(idx, mask=idx < 0) for name, idx in effective_rows.items()
    }
    values = {name: spans[name].take(idx) for name, idx in row_indices.items()}
    since_cols = {
        f"{name}_since": spans[_SINCE].take(idx) for name, idx in row_indices.items()
    }

    # Each output span runs from one state change to the next. No span covers a block's last
    # boundary, so output spans never extend into the next block.
    covered = effective_rows[names[0]] >= 0
    states = map(value_numbers, (values if by_value else values | since_cols).values())
    change_points = np.flatnonzero(
        np.diff(np.stack([covered, *states]), prepend=-1).any(axis=0)
    )
    output_mask = covered[change_points[:-1]]
    starts = change_points[:-1][output_mask]
    stops = change_points[1:][output_mask]
    return pa.record_batch(
        {
            key: spans[key].take(effective_rows[names[0]][starts]),
            START: boundaries.take(starts),
            STOP: boundaries.take(stops),
            **{
                name: column.take(starts)
                for name, column in (values | since_cols).items()
            },
        }
    )


def _build_boundary_index(
    key: str, spans: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted boundary dates of each block, and each span's start and stop index."""
    days = np.concatenate(
        [spans[bound].cast(pa.int32()).to_numpy() for bound in (START, STOP)]
    )
    key_and_day = (np.tile(assign_group_ids(spans, [key, _BLOCK]), 2) << 32) + days
    _, first_idx, positions = np.unique(
        key_and_day, return_index=True, return_inverse=True
    )
    start_idx, stop_idx = positions.reshape(2, -1)
    return pa.array(days[first_idx], pa.date32()), start_idx, stop_idx


def max_covering_row(
    rows: np.ndarray, start_idx: np.ndarray, stop_idx: np.ndarray, size: int
) -> np.ndarray:
    """Return, per position, the maximum of ``rows`` with ``start_idx <= position < stop_idx``.

    Uncovered positions get -1. This is a reverse sparse table: every range is the union of two
    windows of power-of-two width, and from the widest level to the narrowest, each window
    propagates its value to its two halves.
    """
    levels = np.log2(stop_idx[rows] - start_idx[rows]).astype(int)
    max_rows = np.full(size, -1)
    for level in range(levels.max(initial=0), -1, -1):
        width = 2**level
        level_rows = rows[levels == level]
        max_rows[width:] = np.maximum(max_rows[width:], max_rows[:-width])
        np.maximum.at(max_rows, start_idx[level_rows], level_rows)
        np.maximum.at(max_rows, stop_idx[level_rows] - width, level_rows)
    return max_rows
