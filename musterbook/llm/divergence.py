"""Measure how each source's term distribution diverges from its language's and other sources'.

A source's most distinctive terms are found with a k-skyband. One term dominates another if its
source count is no lower, its language count is no higher, and it sorts first in UTF-8 byte order.
It then ranks higher regardless of totals and rounding. Each partition keeps only the terms
dominated by fewer than ``top`` others. The local skybands are merged, and the remaining terms are
ranked exactly.

Pairwise source distances are summed over tiles with a bounded number of sources and terms, so
neither a very large source nor a language with many sources or terms overloads a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.texts import (
    TextBuffer,
    iter_text_chunks,
    offsets_to_parent_indices,
    find_run_starts,
)
from musterbook.operators import join_summary
from musterbook.operators.batches import value_numbers
from musterbook.storage import Scratch, materialize, shuffles_released

# Approximate tile size. Each tile compares two blocks of sources over one slice of the terms.
SOURCES_PER_TILE = 128
TERMS_PER_TILE = 8192

_GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "low", "high", "slice"]
_CHUNK_BYTES = 2**22
_SKYBAND_ROWS = 2**19
_SKYBAND_STEP = 512

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing parameters for a term's share (its scaled relative frequency).

    The share is ``1 + floor(scale * (count + prior) / (total + prior * terms))``.
    """

    prior: int = 5
    scale: int = 10**9

    def share(self, count: str, total: str) -> Column:
        """Build the smoothed share column from the SQL expressions ``count`` and ``total``.

        Decimal arithmetic keeps it exact for large counts. The share is 0 if the vocabulary is empty.
        """
        numerator = f"(CAST({count} AS decimal(20)) + {self.prior}) * {self.scale}"
        return F.expr(
            f"if(terms = 0, 0L, 1 + {numerator} DIV ({total} + {self.prior} * terms))"
        )


def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    top: int = 50,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Rank the most distant sources and most distinctive terms for each ``lang`` and ``source``.

    The result has columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters in ``text``, with A-Z lowercased. A
    language's vocabulary consists of the terms found in at least ``min_documents`` of its rows.
    Every vocabulary term gets a smoothed share for the language and for each of its sources.

    - Part ``pair`` lists every other source in the language, with the L1 distance between the two
      sources' shares. The distance is 0 if the vocabulary is empty.
    - Part ``term`` lists the source's ``top`` terms whose share most exceeds the language's.

    Rows are ranked by descending value, with ties broken by item in UTF-8 byte order. A null text,
    language or source is treated as an empty string, and a source with no terms still gets ``pair``
    rows. Duplicate rows are counted separately, and texts are never truncated. Other columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    key_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _GROUP_KEY
    ]
    with shuffles_released(spark), Scratch(spark) as scratch:
        raw_counts = scratch.table(
            _compute_term_counts(docs.select(*key_cols, F.col("text").cast("binary")))
        )
        vocabulary = scratch.table(
            raw_counts.groupBy("lang", "term")
            .agg(
                F.sum("count").alias("lang_count"),
                F.sum("documents").alias("documents"),
            )
            .filter(F.col("documents") >= min_documents)
            .drop("documents")
        )
        term_counts = scratch.table(
            raw_counts.drop("documents").join(vocabulary, ["lang", "term"])
        )
        scratch.discard(raw_counts)
        group_totals = scratch.table(
            _compute_group_totals(docs.select(*key_cols), term_counts, vocabulary)
        )
        ranked_pairs = _rank_items(
            _compute_source_distances(term_counts, group_totals, smoothing), "pair"
        )
        ranked_terms = _rank_items(
            _compute_excess_shares(
                compute_skyband(term_counts, top), group_totals, smoothing
            ),
            "term",
        )
        return materialize(
            ranked_pairs.union(ranked_terms.filter(F.col("rank") <= top))
        )


def compute_skyband(term_counts: DataFrame, top: int) -> DataFrame:
    """Return a superset of the rows dominated by fewer than ``top`` others in their group.

    Each partition is pruned locally, then again after rebalancing by group key. Spark may split a
    skewed group across partitions, which is safe and only leaves more rows to rank.
    """
    prune = partial(_prune_partition, top)
    local_skybands = term_counts.mapInArrow(prune, term_counts.schema)
    return local_skybands.hint("rebalance", *_GROUP_KEY).mapInArrow(
        prune, term_counts.schema
    )


def _compute_term_counts(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per group."""
    schema = "lang string, source string, term binary, count long, documents long"
    agg_exprs = (F.sum(name).alias(name) for name in ("count", "documents"))
    return (
        docs.mapInArrow(_count_terms_in_batches, schema)
        .groupBy(*_GROUP_KEY, "term")
        .agg(*agg_exprs)
    )


def _count_terms_in_batches(batches: _Batches) -> _Batches:
    for batch in batches:
        # Sort by group so that each chunk spans few groups and emits fewer (group, term) rows.
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEY])
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield _count_terms(batch[row_slice].select(_GROUP_KEY), texts)


def _count_terms(groups: pa.RecordBatch, texts: TextBuffer) -> pa.RecordBatch:
    is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
    lowercased = TextBuffer(texts.data | is_letter.view(np.uint8) << 5, texts.offsets)
    spans = lowercased.runs(is_letter | (texts.data >= 0x80))
    terms = lowercased.cut(spans).dictionary_encode()
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | offsets_to_parent_indices(spans.offsets)
    )
    term_doc_starts = find_run_starts(occurrences)
    term_ids = occurrences[term_doc_starts] >> 32
    row_indices = occurrences[term_doc_starts] & 0xFFFFFFFF
    group_ids = offsets_to_parent_indices(
        np.append(_find_group_starts(groups), len(groups))
    )
    term_group_starts = find_run_starts(term_ids, group_ids[row_indices])
    return (
        groups.take(row_indices[term_group_starts])
        .append_column("term", terms.dictionary.take(term_ids[term_group_starts]))
        .append_column(
            "count",
            np.diff(term_doc_starts[term_group_starts], append=len(occurrences)),
        )
        .append_column(
            "documents", np.diff(term_group_starts, append=len(term_doc_starts))
        )
    )


def _find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(*(value_numbers(batch[name]) for name in _GROUP_KEY))


def _compute_group_totals(
    groups: DataFrame, term_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each group's ``total`` with its language's ``lang_total``, ``terms`` and ``sources``."""
    source_totals = (
        groups.withColumn("count", F.lit(0))
        .union(term_counts.select(*_GROUP_KEY, "count"))
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("count").alias("total"))
    )
    lang_totals = (
        source_totals.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            F.count("lang_count").alias("terms"),
            F.count("source").alias("sources"),
        )
    )
    return join_summary(source_totals, lang_totals, ["lang"])


def _prune_partition(top: int, batches: _Batches) -> _Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SKYBAND_ROWS:
            buffer = [_prune_dominated_cells(pa.concat_batches(buffer), top)]
            if len(buffer[0]) >= _SKYBAND_ROWS // 2:
                yield buffer.pop()
    if buffer:
        yield _prune_dominated_cells(pa.concat_batches(buffer), top)


def _prune_dominated_cells(term_counts: pa.RecordBatch, top: int) -> pa.RecordBatch:
    term_counts = term_counts.sort_by(
        [(name, "ascending") for name in (*_GROUP_KEY, "term")]
    )
    points = np.stack(
        [-term_counts["count"].to_numpy(), term_counts["lang_count"].to_numpy()]
    )
    keep_mask = np.ones(len(term_counts), bool)
    for start, stop in pairwise([*_find_group_starts(term_counts), len(term_counts)]):
        if stop - start > top:
            keep_mask[start:stop] = _compute_skyband_mask(points[:, start:stop], top)
    return term_counts.filter(keep_mask)


def _compute_skyband_mask(points: np.ndarray, top: int) -> np.ndarray:
    """Return a mask of the points dominated by fewer than ``top`` others.

    A point is dominated by any earlier point that is less than or equal to it on both axes.
    Dominance is transitive, so only points in the skyband need to be counted as dominators.
    """
    ranks = np.stack([np.unique(axis, return_inverse=True)[1] for axis in points])
    ranks = ranks.astype(np.min_scalar_type(ranks.max()))

    def is_dominated_by(indices: np.ndarray, other_indices: np.ndarray) -> np.ndarray:
        return (ranks[0, other_indices] <= ranks[0, indices, None]) & (
            ranks[1, other_indices] <= ranks[1, indices, None]
        )

    def count_per_row(mask: np.ndarray) -> np.ndarray:
        return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1)

    skyband = np.zeros(0, np.intp)
    keep_mask = np.zeros(ranks.shape[1], bool)
    for start in range(0, len(keep_mask), _SKYBAND_STEP):
        candidates = np.arange(start, min(start + _SKYBAND_STEP, len(keep_mask)))
        n_dominators = count_per_row(is_dominated_by(candidates, skyband))
        candidates = candidates[n_dominators < top]
        n_dominators = n_dominators[n_dominators < top]
        skyband = np.append(
            skyband,
            candidates[
                n_dominators
                + count_per_row(np.tril(is_dominated_by(candidates, candidates), -1))
                < top
            ],
        )
    keep_mask[skyband] = True
    return keep_mask


def _compute_excess_shares(
    term_counts: DataFrame, groups: DataFrame, smoothing: Smoothing
) -> DataFrame:
    excess = smoothing.share("count", "total") - smoothing.share(
        "lang_count", "lang_total"
    )
    item_col = F.col("term").cast("string").alias("item")
    value_col = excess.alias("value")
    return (
        term_counts.join(groups, _GROUP_KEY)
        .select(*_GROUP_KEY, item_col, value_col)
        .filter("value > 0")
    )


def _compute_source_distances(
    term_counts: DataFrame, groups: DataFrame, smoothing: Smoothing
) -> DataFrame:
    """Compute the L1 distance between the term shares of each pair of sources in a language.

    Each tile receives the rows for its sources and terms, plus one null-term row per source holding
    the default share of an unseen term. This avoids materializing zero-count rows.
    """
    n_slices = F.greatest(F.ceil(F.col("terms") / TERMS_PER_TILE), F.lit(1))
    n_blocks = F.ceil(F.col("sources") / SOURCES_PER_TILE)
    groups = groups.withColumns({"slices": n_slices, "blocks": n_blocks})
    term_rows = term_counts.join(groups, _GROUP_KEY).withColumn(
        "slice", F.pmod(F.xxhash64("term"), "slices")
    )
    default_rows = groups.withColumn(
        "slice", F.explode(F.expr("sequence(0, slices - 1)"))
    )
    tile_rows = (
        term_rows.unionByName(default_rows, allowMissingColumns=True)
        .withColumn("share", smoothing.share("coalesce(count, 0)", "total"))
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*_TILE_KEY, "block", "terms", "source", "term", "share")
    )
    pair_distances = (
        tile_rows.groupBy(*_TILE_KEY)
        .applyInArrow(
            _compute_tile_distances, "lang string, a string, b string, value long"
        )
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    return pair_distances.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the distance between each pair of its sources.

    The contribution is relative to a baseline in which both sources have their default share for
    every term. Slice 0 also adds the baseline itself.
    """
    lang, low_block, high_block, slice_index, vocab_size = (
        tile[name][0].as_py() for name in (*_TILE_KEY, "terms")
    )
    default_rows = tile.filter(tile["term"].is_null()).sort_by("source")
    term_rows = tile.select(["source", "term", "share"]).filter(tile["term"].is_valid())
    default_shares = default_rows["share"].to_numpy()
    block_ids = default_rows["block"].to_numpy()
    sources = pa.concat_arrays(
        [*default_rows["source"].chunks, *term_rows["source"].chunks]
    )
    columns = value_numbers(term_rows["term"].combine_chunks())
    shares = np.repeat(default_shares[:, None], columns.max(initial=-1) + 1, axis=1)
    shares[value_numbers(sources)[len(default_rows) :], columns] = term_rows[
        "share"
    ].to_numpy()

    a, b = np.nonzero(
        np.triu((block_ids[:, None] != block_ids) | (low_block == high_block), 1)
    )
    distances = np.abs(default_shares[a] - default_shares[b]) * (
        (0 if slice_index else vocab_size) - shares.shape[1]
    )
    for start, stop in pairwise([*find_run_starts(a), len(a)]):
        distances[start:stop] += np.abs(shares[b[start:stop]] - shares[a[start]]).sum(
            axis=1
        )
    columns = [
        pa.repeat(lang, len(a)),
        default_rows["source"].take(a),
        default_rows["source"].take(b),
        distances,
    ]
    return pa.table(columns, ["lang", "a", "b", "value"])


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
