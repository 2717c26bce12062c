"""Contact analysis for groups of any size, without enumerating member pairs.

Two members are contacts if they have spans in the same group that overlap by at least one day.
Spans must already be merged per member and group.
"""

from __future__ import annotations

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.batches import Batches, assign_group_ids, rebatch_by_group
from musterbook.operators.joins import join_summary
from musterbook.operators.range_joins import intersect_spans
from musterbook.operators.spans import RUN, START, STOP, mark_runs, merge_spans
from musterbook.storage import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of spans per member partition. A task holds one partition at a time, as bitsets.
SPANS_PER_PART = 2048


def meeting_edges(spans: DataFrame, member: str, group: str) -> DataFrame:
    """Return at most one edge per span, preserving the connectivity of the full contact graph.

    Within a group, each span in a run of overlapping spans is linked to the run's minimum member.
    """
    runs = mark_runs(spans, [group], carried=[F.min(member).alias("_hub")], gap=-1)
    hub = F.min("_hub").over(Window.partitionBy(group, RUN))
    with_hub = spans.join(runs.select(group, START, hub.alias("_hub")), [group, START])
    return with_hub.filter(F.col(member) != F.col("_hub")).select(member, "_hub")


def count_met(spans: DataFrame, member: str, group: str, name: str) -> DataFrame:
    """Return each member's exact number of distinct contacts across all groups, excluding itself.

    Members are partitioned by their largest group, so contacts tend to be colocated in a few
    partitions. The spans of a partition's own members form its build side. Each span probes only
    the partitions with an overlapping span in its group, and collects its contacts as a bitset.
    """
    spans = spans.select(
        F.col(member).alias("member"), F.col(group).alias("group"), START, STOP
    )
    num_partitions = max(1, math.ceil(spans.count() / SPANS_PER_PART))
    salt = F.pmod(F.xxhash64("member"), F.ceil(F.col("count") / SPANS_PER_PART))
    partition_id = F.pmod(F.xxhash64("group", salt), num_partitions)
    member_partitions = (
        join_summary(spans, spans.groupBy("group").count(), ["group"])
        .groupBy("member")
        .agg(
            (
                F.max(F.col("count") * num_partitions + partition_id) % num_partitions
            ).alias("part")
        )
    )
    build_spans = materialize(join_summary(spans, member_partitions, ["member"]))
    probe_spans = intersect_spans(
        spans, merge_spans(build_spans, ["group", "part"]), ["group"]
    )
    return (
        build_spans.withColumn("is_visit", F.lit(False))
        .unionByName(probe_spans.withColumn("is_visit", F.lit(True)))
        .repartition("part")
        .sortWithinPartitions("part", "is_visit", "member", "group")
        .mapInArrow(_count_contacts_by_partition, "member long, met long")
        .groupBy(F.col("member").alias(member))
        .agg((F.sum("met") - 1).alias(name))
    )


def _count_contacts_by_partition(batches: Batches) -> Batches:
    """Count each probe-side member's contacts in each partition, including the member itself."""
    build_batches: list[pa.RecordBatch] = []
    for batch in rebatch_by_group(["part", "is_visit", "member"], batches):
        starts = np.flatnonzero(
            np.diff(assign_group_ids(batch, ["part", "is_visit"]), prepend=-1)
        )
        for rows in (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        ):
            if build_batches and build_batches[0]["part"][0] != rows["part"][0]:
                build_batches = []
            if rows["is_visit"][0].as_py():
                yield _count_visitor_contacts(rows, pa.concat_batches(build_batches))
            else:
                build_batches.append(rows)


def _count_visitor_contacts(
    probe: pa.RecordBatch, build: pa.RecordBatch
) -> pa.RecordBatch:
    """Count the distinct ``build`` members that overlap each ``probe`` member.

    Both sides are processed in chunks, in case a single member has a very large number of spans.
    """
    probe_members, member_idx = np.unique(probe["member"], return_inverse=True)
    build_members, bit_idx = np.unique(build["member"], return_inverse=True)
    build = build.append_column("bit", bit_idx)
    contacts = np.zeros((len(probe_members), len(build_members) // 64 + 1), np.uint64)
    chunk_size = 2 * SPANS_PER_PART
    for start in range(0, len(probe), chunk_size):
        chunk = probe.slice(start, chunk_size)
        candidates = build.filter(pc.is_in(build["group"], chunk["group"]))
        for offset in range(0, len(candidates), chunk_size):
            bits = _overlap_bitsets(
                chunk, candidates.slice(offset, chunk_size), contacts.shape[1]
            )
            np.bitwise_or.at(contacts, member_idx[start : start + chunk_size], bits)
    return pa.record_batch(
        {"member": probe_members, "met": np.bitwise_count(contacts).sum(1, np.int64)}
    )


def _overlap_bitsets(
    probe: pa.RecordBatch, build: pa.RecordBatch, num_words: int
) -> np.ndarray:
    """Return, for each ``probe`` span, a bitset of the ``build`` members that overlap it."""
    # Pack the group index into the high bits so that groups occupy disjoint ranges of one axis.
    endpoints = [
        (pc.index_in(side["group"], probe["group"]).to_numpy().astype(np.int64) << 32)
        + side[bound].cast(pa.int32()).to_numpy()
        for side in (probe, build)
        for bound in (START, STOP)
    ]
    boundaries = np.unique(np.concatenate(endpoints))
    start_idx, stop_idx, *build_bounds = (
        np.searchsorted(boundaries, days) for days in endpoints
    )

    bit_idx = build["bit"].to_numpy()
    active = np.zeros((len(boundaries), num_words), np.uint64)
    for position in build_bounds:
        np.bitwise_xor.at(
            active, (position, bit_idx // 64), 1 << (bit_idx % 64).astype(np.uint64)
        )
    active = np.bitwise_xor.accumulate(active)

    # Sparse table range query: every span is the union of two windows of power-of-two width. At
    # each level, active[i] holds the members active anywhere in the window starting at boundary i.
    overlaps = np.zeros((len(probe), num_words), np.uint64)
    levels = np.log2(stop_idx - start_idx).astype(int)
    for level in range(levels.max() + 1):
        width, mask = 2**level, levels == level
        overlaps[mask] = active[start_idx[mask]] | active[stop_idx[mask] - width]
        active[:-width] |= active[width:]
    return overlaps
