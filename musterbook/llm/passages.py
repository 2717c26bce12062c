"""Co-locate passages that may contain the same window in one task, even under heavy skew.

A window is the shortest span of text that counts as a repeat. Each window derives a *seed* from its
content, so identical windows have identical seeds. Consecutive windows with the same seed form a
*passage*. Seeds that occur once are dropped while passages are still only offsets; the text of the
rest is partitioned by seed into shards of a few megabytes, where a ``RepeatMatcher`` compares them.

A seed with too many passages is salted across shards. Repeats within a shard are resolved there.
Each distinct window of such a seed is then fingerprinted, and windows with matching fingerprints
are compared in a follow-up pass. Hashes only select candidates; every match is verified on bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.rows import ROW_KEY
from musterbook.llm.texts import TextBuffer, to_list_array, find_run_starts
from musterbook.operators import join_summary, roughly_restrict
from musterbook.operators.batches import rebatch_by_group
from musterbook.session import get_shuffle_partitions
from musterbook.storage import Scratch

# Bytes of passages compared at a time, and the maximum that a single seed contributes to a shard.
SHARD_BYTES = 2**21
SEED_BYTES = 2**20
_MAX_SHARDS_PER_TASK = 32

# A passage spans ``size`` bytes from ``start``, with its seed at offset ``anchor``. ``windows`` is its
# window count, or 0 in follow-up passes, where the passage is itself a window. Consecutive duplicates,
# as in a long run of one letter, collapse into one row that represents all ``copies`` up to ``stop``.
PASSAGE_FIELDS = {
    **dict.fromkeys([*ROW_KEY, "start", "stop", "copies"], "long"),
    **dict.fromkeys(["size", "anchor", "windows"], "int"),
}
PASSAGE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PASSAGE_FIELDS.items())
RANGE_SCHEMA = "row_id long, row_hash long, start long, stop long, kind long"

_MATCH_LISTS_SCHEMA = (
    f"bucket long, passages long, found array<struct<{RANGE_SCHEMA}, settled boolean>>"
)
_PASSAGES_PER_BATCH = 5000
_PASSAGES_PER_LISTING = 256
# Expanding a part into individual windows takes many times its size, so it is split into buckets.
_BUCKETS_PER_PART = 16

Batches = Iterator[pa.RecordBatch]


class PassageRanges(NamedTuple):
    """Byte ranges within the passages indexed by ``owners``, each labelled with an integer kind."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    kinds: np.ndarray


class RepeatMatcher(Protocol):
    """Finds repeats in a shard whose rows have ``seed``, ``anchor``, ``windows`` and ``text``."""

    def repeated(self, passages: pa.RecordBatch) -> PassageRanges:
        """Return ranges covering the windows that occur more than once in these passages."""

    def windows(self, passages: pa.RecordBatch) -> PassageRanges:
        """Return every window in these passages, with its fingerprint as the kind."""


@dataclass(frozen=True)
class SelectedPassages:
    """The ordered passages of a chunk of texts, stored as offsets into that chunk."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    windows: np.ndarray

    def rows(
        self, keys: pa.RecordBatch, texts: TextBuffer, seeds: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Collapse consecutive duplicates; return the retained indices and their ``PASSAGE_FIELDS``."""
        text_idx = np.searchsorted(texts.offsets, self.starts, "right") - 1
        is_run_start = np.ones(len(text_idx), bool)
        if len(
            same_seed := np.flatnonzero(
                (np.diff(text_idx) == 0) & (np.diff(seeds) == 0)
            )
        ):
            data = texts.data.tobytes()
            bounds = (
                offsets[same_seed + shift]
                for shift in (0, 1)
                for offsets in (self.starts, self.stops)
            )
            is_run_start[same_seed + 1] = [
                data[a:b] != data[c:d] for a, b, c, d in zip(*bounds)
            ]
        run_starts = np.flatnonzero(is_run_start)
        copies = np.diff(run_starts, append=len(is_run_start))
        text_offsets = texts.offsets[text_idx[run_starts]]
        starts = self.starts[run_starts]
        return run_starts, pa.record_batch(
            {
                **{name: keys[name].take(text_idx[run_starts]) for name in ROW_KEY},
                "start": starts - text_offsets,
                "stop": self.stops[run_starts + copies - 1] - text_offsets,
                "copies": copies,
                "size": (self.stops[run_starts] - starts).astype(np.int32),
                "anchor": (self.anchors[run_starts] - starts).astype(np.int32),
                "windows": self.windows[run_starts].astype(np.int32),
            }
        )


def find_repeated_ranges(
    scratch: Scratch, texts: DataFrame, passages: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Return byte ranges covering all windows that occur more than once, with ``RANGE_SCHEMA``.

    ``passages`` has ``seed`` and the ``PASSAGE_FIELDS`` columns. ``texts`` has the row key and
    ``text`` of their source rows. Raises ``ValueError`` if a source row is missing or has changed.
    """
    range_dfs = [
        passages.filter("copies > 1").selectExpr(
            *ROW_KEY, "start", "stop", "0L AS kind"
        )
    ]
    while True:
        candidates = scratch.table(_filter_shared_seeds(passages))
        num_expected, total_bytes = candidates.agg(F.count("*"), F.sum("size")).first()
        if not num_expected:
            break
        matches = scratch.table(
            _compare_passages(
                texts, candidates, math.ceil(total_bytes / SHARD_BYTES), matcher
            )
        )
        scratch.discard(candidates)
        num_compared, num_pending = matches.agg(
            F.sum("passages"), F.count("bucket")
        ).first()
        if len(range_dfs) == 1 and num_compared != num_expected:
            raise ValueError(
                f"the texts have changed: {num_compared or 0} passages, not {num_expected}"
            )
        range_dfs.append(
            matches.filter("bucket IS NULL").select(F.inline("found")).drop("settled")
        )
        if not num_pending:
            break
        buckets = matches.filter("bucket IS NOT NULL").groupBy("bucket")
        passages = scratch.table(
            buckets.applyInArrow(
                _collect_cross_shard_windows, f"seed long, {PASSAGE_SCHEMA}"
            )
        )
    return reduce(DataFrame.union, range_dfs)


def group_ranges_by_row(ranges: DataFrame) -> DataFrame:
    """Collect each row's distinct ranges into a sorted ``ranges`` array."""
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "stop", "kind")))
    return ranges.groupBy(*ROW_KEY).agg(sorted_ranges.alias("ranges"))


def deduplicate_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first-occurrence indices, inverse indices and counts of the distinct texts."""
    codes = texts.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True, return_inverse=True, return_counts=True)[
        1:
    ]


def _filter_shared_seeds(passages: DataFrame) -> DataFrame:
    """Keep passages whose seed occurs more than once, adding the seed's salt count as ``parts``."""
    num_parts = F.ceil(F.least(F.sum("size") / SEED_BYTES, F.count("*") / 8))
    seeds = passages.groupBy("seed").agg(
        F.when(F.count("*") > 1, num_parts).alias("parts")
    )
    return join_summary(passages.drop("stop", "copies"), seeds.dropna(), ["seed"])


def _compare_passages(
    texts: DataFrame, candidates: DataFrame, shards: int, matcher: RepeatMatcher
) -> DataFrame:
    passage_struct = F.struct(*candidates.drop(*ROW_KEY).columns)
    passages_by_row = candidates.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(passage_struct)).alias("wanted")
    )
    prefiltered_texts = roughly_restrict(texts, candidates, ROW_KEY)
    max_partitions = max(
        get_shuffle_partitions(texts.sparkSession), shards // _MAX_SHARDS_PER_TASK
    )
    return (
        join_summary(
            prefiltered_texts.select(*ROW_KEY, F.col("text").cast("binary")),
            passages_by_row,
            ROW_KEY,
        )
        .mapInArrow(
            partial(_extract_passages, shards),
            f"{candidates.schema.toDDL()}, text binary, shard int",
        )
        .repartitionById(min(shards, max_partitions), F.col("shard"))
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_match_shards, matcher), _MATCH_LISTS_SCHEMA)
    )


def _extract_passages(shards: int, batches: Batches) -> Batches:
    """Slice the requested passages out of their texts and assign each to a shard.

    Duplicate rows are distributed round-robin over the parts of a salted seed. Shard contents do
    not depend on row order, so a retried task produces the same shards.
    """
    seen_counts: Counter[int] = Counter()
    for batch in batches:
        salts = batch["row_hash"].to_numpy() >> 1
        for row, row_hash in enumerate(salts.tolist()):
            salts[row] += seen_counts[row_hash]
            seen_counts[row_hash] += 1
        parent_idx = batch["wanted"].value_parent_indices()
        passages = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        for column_idx, name in enumerate(ROW_KEY, 1):
            passages = passages.add_column(
                column_idx, name, batch[name].take(parent_idx)
            )
        text_views = [memoryview(text.as_buffer()) for text in batch["text"]]
        for offset in range(0, len(passages), _PASSAGES_PER_BATCH):
            chunk = passages.slice(offset, _PASSAGES_PER_BATCH)
            text_idx = parent_idx.slice(offset, len(chunk))
            spans = zip(
                *(
                    column.to_pylist()
                    for column in (text_idx, chunk["start"], chunk["size"])
                )
            )
            passage_texts = [
                text_views[row][start : start + size] for row, start, size in spans
            ]
            seed = chunk["seed"].to_numpy()
            num_parts = chunk["parts"].to_numpy()
            shard = (seed % shards + salts[text_idx] % num_parts) % shards
            chunk = chunk.append_column("text", pa.array(passage_texts, pa.binary()))
            yield chunk.append_column("shard", shard.astype(np.int32))
    pa.default_memory_pool().release_unused()


def _match_shards(matcher: RepeatMatcher, batches: Batches) -> Batches:
    """For each shard, yield one list of repeated ranges, then its salted seeds' windows by bucket."""
    for batch in rebatch_by_group(["shard"], batches):
        for shard_start, shard_stop in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            passages = batch[shard_start:shard_stop]
            repeated = matcher.repeated(passages)
            doc_ranges = _to_document_ranges(
                passages, repeated, np.ones(len(repeated.owners), bool)
            )
            yield _build_match_lists(
                [None], len(passages), doc_ranges, np.zeros(1, int)
            )
            salted = passages.filter(passages["parts"].to_numpy() > 1).sort_by("seed")
            first_idx, _, copies = deduplicate_texts(salted["text"])
            for start in range(0, len(first_idx), _PASSAGES_PER_LISTING):
                chunk = slice(start, start + _PASSAGES_PER_LISTING)
                yield _deduplicate_windows(
                    matcher, salted.take(first_idx[chunk]), copies[chunk]
                )
    pa.default_memory_pool().release_unused()


def _deduplicate_windows(
    matcher: RepeatMatcher, passages: pa.RecordBatch, copies: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate the windows of distinct passages, marking those that repeat as ``settled``."""
    if passages["windows"][0].as_py():
        windows = matcher.windows(passages)
    else:
        sizes = passages["size"].to_numpy()
        seeds = passages["seed"].to_numpy()
        windows = PassageRanges(
            np.arange(len(sizes)), np.zeros_like(sizes), sizes, seeds
        )
    fingerprints, first_idx, counts = np.unique(
        windows.kinds, return_index=True, return_counts=True
    )
    passage_idx = windows.owners[first_idx]
    seed, num_parts = (
        passages[name].to_numpy()[passage_idx] for name in ("seed", "parts")
    )
    bucket = (seed >> 1) + fingerprints % (num_parts * _BUCKETS_PER_PART)
    order = np.lexsort([first_idx, bucket])
    settled = (counts > 1) | (copies[passage_idx] > 1)
    doc_ranges = _to_document_ranges(
        passages, PassageRanges(*(c[first_idx[order]] for c in windows)), settled[order]
    )
    bucket_starts = find_run_starts(bucket[order])
    return _build_match_lists(
        bucket[order[bucket_starts]].tolist(), 0, doc_ranges, bucket_starts
    )


def _to_document_ranges(
    passages: pa.RecordBatch, found: PassageRanges, settled: np.ndarray
) -> pa.StructArray:
    passage_starts = passages["start"].to_numpy()[found.owners]
    return pa.record_batch(
        {
            **{name: passages[name].take(found.owners) for name in ROW_KEY},
            "start": passage_starts + found.starts,
            "stop": passage_starts + found.stops,
            "kind": found.kinds.astype(np.int64),
            "settled": settled,
        }
    ).to_struct_array()


def _build_match_lists(
    buckets: list[int | None], passages: int, found: pa.StructArray, starts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "passages": np.full(len(buckets), passages),
            "found": to_list_array(found, np.append(starts, len(found))),
        }
    )


def _collect_cross_shard_windows(lists: pa.Table) -> pa.Table:
    """Return unsettled windows whose fingerprint also occurs in another shard, as passages.

    One settled window per fingerprint is included, if there is one, to compare them against.
    """
    windows = pa.Table.from_struct_array(lists["found"].combine_chunks().flatten())
    windows = windows.sort_by([("kind", "ascending"), ("settled", "descending")])
    keep_mask = ~windows["settled"].to_numpy()
    group_starts = find_run_starts(windows["kind"].to_numpy())
    group_sizes = np.diff(group_starts, append=len(windows))
    needs_comparison = (group_sizes > 1) & keep_mask[group_starts + group_sizes - 1]
    keep_mask[group_starts] = True
    windows = windows.filter(keep_mask & np.repeat(needs_comparison, group_sizes))
    sizes = (windows["stop"].to_numpy() - windows["start"].to_numpy()).astype(np.int32)
    return pa.table(
        {
            "seed": windows["kind"],
            **{name: windows[name] for name in (*ROW_KEY, "start", "stop")},
            "copies": np.ones(len(sizes), np.int64),
            "size": sizes,
            "anchor": np.zeros_like(sizes),
            "windows": np.zeros_like(sizes),
        }
    )
