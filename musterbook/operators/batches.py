"""Helpers for processing the Arrow batches of a sorted partition by group."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def value_numbers(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values, including null, as 0-based codes in order of first appearance."""
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a 0-based group ID to each run of consecutive rows with equal keys."""
    return (
        np.diff([value_numbers(batch[key]) for key in keys], prepend=0)
        .any(axis=0)
        .cumsum()
    )


def rebatch_by_group(keys: Sequence[str], batches: Batches) -> Batches:
    """Rebatch sorted input so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_ids = assign_group_ids(batch, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
