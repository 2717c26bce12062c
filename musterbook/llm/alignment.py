"""Align two tokenizers on a corpus and count their overlapping token pairs.

A link is an A token and a B token whose byte ranges overlap. The first pass aligns every text, and
each task computes the document frequency of each linked ID pair. The distinct pairs are sharded by
A token ID, and a minimal perfect hash is built per shard. Per-task counts are converted to dense
vectors indexed by that hash and summed by tree aggregation. The second pass realigns the texts and
looks up their links, which avoids storing per-document links between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.perfect_hash import PerfectHash
from musterbook.llm.succinct import RankedBits
from musterbook.llm.texts import (
    TextBuffer,
    iter_text_chunks,
    factorize,
    to_list_array,
    map_texts,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_starts,
)
from musterbook.llm.tokenizer_pair import Alignment, TokenizerPair
from musterbook.storage import Scratch, materialize, shuffles_released

# Number of vectors summed at each node of the aggregation tree.
FAN_IN = 16

# Approximate upper bound on the number of pairs per shard, independent of the corpus.
_POSSIBLE_PAIRS_PER_SHARD = 2**25
_PAIRS_PER_FLUSH = 2**21
_CHUNK_BYTES = 2**21

_PERFECT_HASH_SCHEMA = (
    "shard long, widths array<long>, bits array<long>, pairs array<long>"
)
_COUNT_VECTOR_SCHEMA = "shard long, node long, counts array<long>"
_ALIGNMENT_STATS_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string"
)
_RESULT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]

_Aligner = Callable[[TextBuffer], Alignment]
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of ``size`` linked token ID pairs, stored as one row per shard."""

    shards: DataFrame
    size: int

    def table(self) -> DataFrame:
        """Return one row per pair with ``a_id``, ``b_id``, ``documents`` and ``is_best``.

        ``is_best`` is true if the pair has the highest document frequency for its A token ID.
        """
        return self.shards.select(
            F.inline(F.arrays_zip("pairs", "counts", "best"))
        ).selectExpr(
            "pairs >> 32 AS a_id",
            f"pairs & {2**32 - 1} AS b_id",
            "counts AS documents",
            "best AS is_best",
        )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """For each (A, B) token ID pair, count the rows of ``docs`` in whose ``text`` they overlap."""
    spark = docs.sparkSession
    parent_node = F.expr(f"node DIV {FAN_IN}")
    count_pairs = partial(
        _count_pairs_in_batches, tokenizers.aligner(), _get_shard_count(tokenizers)
    )
    with shuffles_released(spark), Scratch(spark) as scratch:
        sparse_counts = scratch.table(
            docs.select(F.col("text").cast("binary"))
            .mapInArrow(
                count_pairs, "shard long, pairs array<long>, counts array<long>"
            )
            .withColumn("node", F.spark_partition_id())
            .withColumn("node", parent_node)
        )
        distinct_pairs = sparse_counts.select(
            "shard", F.explode("pairs").alias("pair")
        ).distinct()
        hashes = scratch.table(
            distinct_pairs.groupBy("shard").applyInArrow(
                _build_perfect_hash, _PERFECT_HASH_SCHEMA
            )
        )

        leaves = (
            sparse_counts.selectExpr("shard", "node AS leaf")
            .distinct()
            .join(hashes, "shard")
        )
        leaves = leaves.toDF(*leaves.columns).groupBy("shard", "leaf")
        vectors = (
            sparse_counts.groupBy("shard", "node")
            .cogroup(leaves)
            .applyInArrow(_densify, _COUNT_VECTOR_SCHEMA)
        )
        max_node = sparse_counts.agg(F.max("node")).first()[0]
        while max_node:
            parents = vectors.withColumn("node", parent_node).groupBy("shard", "node")
            vectors, max_node = (
                parents.applyInArrow(_sum_count_vectors, _COUNT_VECTOR_SCHEMA),
                max_node // FAN_IN,
            )

        best_flags = F.arrow_udf(_flag_top_pairs_per_id, "array<boolean>")(
            "pairs", "counts"
        )
        shards = materialize(
            hashes.join(vectors.drop("node"), "shard").withColumn("best", best_flags)
        )
    return LinkCounts(shards, shards.agg(F.sum(F.size("best"))).first()[0] or 0)


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: LinkCounts | None = None,
    max_broadcast_pairs: int = 2**22,
) -> DataFrame:
    """Return token alignment statistics for each row of ``docs``.

    Tokenizer A encodes the text with a leading space, and tokenizer B encodes it as is.

    ``n_a`` and ``n_b`` are the token counts. Shared token boundaries split the tokens into
    ``n_groups`` groups, serialized in ``groups`` as ``a1,a2|b1;a3|b2,b3``. ``n_links`` is the number
    of token pairs whose byte ranges overlap. ``count_sum`` is the sum of ``counts`` over these
    links, and ``n_best`` is the number of links with the highest count for their A token ID,
    including ties. ``counts`` is computed from ``docs`` by default. A pair missing from ``counts``
    has count 0 and is never counted in ``n_best``.

    Special token strings are treated as plain text. A text that is null, empty or does not
    round-trip through both tokenizers gets zero counts and no groups. Duplicate rows are counted
    separately, and IDs do not affect the statistics. Texts are never truncated, but a task needs
    about 50 times a text's size in memory. Other columns are ignored, and empty input produces an
    empty result.

    The counts are broadcast if they contain at most ``max_broadcast_pairs`` pairs (18 bytes each).
    Otherwise they are joined to the links, with the same result.
    """
    counts = counts or count_links(docs, tokenizers)
    score_fn = (
        _score_with_broadcast
        if counts.size <= max_broadcast_pairs
        else _score_with_join
    )
    return score_fn(docs, tokenizers, counts).select(*_RESULT_COLUMNS)


def _score_with_broadcast(
    docs: DataFrame, tokenizers: TokenizerPair, counts: LinkCounts
) -> DataFrame:
    shard_table = counts.shards.toArrow()
    align = tokenizers.aligner()
    n_shards = _get_shard_count(tokenizers)
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        {
            shard: (
                _load_perfect_hash(shard_table, i),
                _get_list_values(shard_table, "counts", i),
                _get_list_values(shard_table, "best", i),
            )
            for i, shard in enumerate(shard_table["shard"].to_pylist())
        }
    )

    def score_chunk(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        alignment = align(texts)
        pairs, pair_codes = factorize(alignment.links.values.to_numpy())
        doc_counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        for shard, indices in _split_by_shard(pairs, n_shards):
            if shard in broadcast_shards.value:
                perfect_hash, shard_counts, best_flags = broadcast_shards.value[shard]
                slots = perfect_hash.slots(pairs[indices])
                indices = indices[slots >= 0]
                slots = slots[slots >= 0]
                doc_counts[indices], is_best[indices] = (
                    shard_counts[slots],
                    best_flags[slots],
                )
        return {
            **_compute_alignment_stats(alignment),
            "n_best": alignment.per_text(alignment.links, is_best.take(pair_codes)),
            "count_sum": alignment.per_text(
                alignment.links, doc_counts.take(pair_codes)
            ),
        }

    stats_col = map_texts(
        "text",
        score_chunk,
        f"{_ALIGNMENT_STATS_SCHEMA}, n_best long, count_sum long",
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", stats_col.alias("found")).select("doc_id", "found.*")


def _score_with_join(
    docs: DataFrame, tokenizers: TokenizerPair, counts: LinkCounts
) -> DataFrame:
    align = tokenizers.aligner()

    def align_chunk(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        alignment = align(texts)
        pairs, text_indices, pair_indices, occurrences = _count_distinct_links(
            alignment
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        columns = {
            "a_id": pairs[pair_indices] >> 32,
            "b_id": pairs[pair_indices] & 0xFFFFFFFF,
            "times": occurrences,
        }
        links = pa.record_batch(columns).to_struct_array()
        return {
            **_compute_alignment_stats(alignment),
            "links": to_list_array(links, offsets),
        }

    schema = f"{_ALIGNMENT_STATS_SCHEMA}, links array<struct<a_id:long,b_id:long,times:long>>"
    aligned_df = docs.select(
        "doc_id", map_texts("text", align_chunk, schema, _CHUNK_BYTES).alias("found")
    )
    indexed_df = materialize(
        aligned_df.selectExpr("doc_id", "found.*", "monotonically_increasing_id() AS n")
    )
    scores_df = (
        indexed_df.select("n", F.inline("links"))
        .join(counts.table().hint("merge"), ["a_id", "b_id"])
        .groupBy("n")
        .agg(
            F.expr("sum(if(is_best, times, 0))").alias("n_best"),
            F.expr("sum(times * documents)").alias("count_sum"),
        )
    )
    return indexed_df.join(scores_df, "n", "left").fillna(0, ["n_best", "count_sum"])


def _compute_alignment_stats(alignment: Alignment) -> dict[str, np.ndarray | pa.Array]:
    return {
        "n_a": alignment.per_text(alignment.a),
        "n_b": alignment.per_text(alignment.b),
        "n_groups": alignment.per_text(alignment.a, alignment.a_closes),
        "n_links": alignment.per_text(alignment.links),
        "groups": alignment.groups(),
    }


def _get_shard_count(tokenizers: TokenizerPair) -> int:
    return math.ceil(
        len(tokenizers.a_bytes) * len(tokenizers.b_bytes) / _POSSIBLE_PAIRS_PER_SHARD
    )


def _split_by_shard(
    pairs: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID of each non-empty shard and the indices of its pairs."""
    shard_ids = (pairs >> 32) % n_shards
    order = np.argsort(shard_ids)
    for start, stop in pairwise([*find_run_starts(shard_ids[order]), len(order)]):
        yield int(shard_ids[order[start]]), order[start:stop]


def _count_distinct_links(
    alignment: Alignment,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct pairs, then parallel arrays of text index, pair index and count."""
    pairs, pair_codes = factorize(alignment.links.values.to_numpy())
    offsets = alignment.links.offsets.to_numpy()
    link_counts = np.diff(offsets).take(alignment.uses)
    link_keys = (
        offsets_to_parent_indices(counts_to_offsets(link_counts)[alignment.offsets])
        << 32
    )
    link_keys |= pair_codes.take(ranges(offsets.take(alignment.uses), link_counts))
    link_keys.sort()
    run_starts = find_run_starts(link_keys)
    occurrences = np.diff(run_starts, append=len(link_keys))
    link_keys = link_keys.take(run_starts)
    return pairs, link_keys >> 32, link_keys & 0xFFFFFFFF, occurrences


def _count_pairs_in_batches(
    align: _Aligner, n_shards: int, batches: _Batches
) -> _Batches:
    """Count documents per pair within a task, yielding one row of arrays per shard on each flush."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            pairs, _, pair_indices, _ = _count_distinct_links(align(texts))
            buffer.append(
                np.column_stack(
                    [pairs, np.bincount(pair_indices, minlength=len(pairs))]
                )
            )
            if sum(map(len, buffer)) >= _PAIRS_PER_FLUSH:
                yield from _sum_counts_by_shard(buffer, n_shards)
                buffer = []
    if buffer:
        yield from _sum_counts_by_shard(buffer, n_shards)


def _sum_counts_by_shard(counted: list[np.ndarray], n_shards: int) -> _Batches:
    rows = np.concatenate(counted)
    rows = rows[rows[:, 1] > 0]
    pairs, pair_codes = factorize(rows[:, 0])
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, pair_codes, rows[:, 1])
    for shard, indices in _split_by_shard(pairs, n_shards):
        yield pa.record_batch(
            {"shard": [shard], "pairs": [pairs[indices]], "counts": [counts[indices]]}
        )


def _build_perfect_hash(rows: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.build(rows["pair"].to_numpy())
    list_columns = (
        [perfect_hash.widths],
        [perfect_hash.bits.words.view(np.int64)],
        [perfect_hash.keys],
    )
    return pa.table(
        [rows["shard"][:1], *list_columns], ["shard", "widths", "bits", "pairs"]
    )


def _load_perfect_hash(rows: pa.Table, row_index: int) -> PerfectHash:
    widths, bits, pairs = (
        _get_list_values(rows, name, row_index) for name in ("widths", "bits", "pairs")
    )
    return PerfectHash(widths, RankedBits.of_words(bits.view(np.uint64)), pairs)


def _get_list_values(rows: pa.Table, name: str, row_index: int) -> np.ndarray:
    return rows[name][row_index].values.to_numpy(zero_copy_only=False)


def _densify(sparse: pa.Table, hashes: pa.Table) -> pa.Table:
    """Sum several tasks' sparse counts into a dense vector with one slot per pair in the shard."""
    perfect_hash = _load_perfect_hash(hashes, 0)
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    for row_index in range(len(sparse)):
        slots = perfect_hash.slots(_get_list_values(sparse, "pairs", row_index))
        if np.any(slots < 0):
            raise RuntimeError(
                "a counted pair is missing from the perfect hash of its shard"
            )
        counts[slots] += _get_list_values(sparse, "counts", row_index)
    return sparse.select(["shard", "node"])[:1].append_column(
        "counts", pa.array([counts])
    )


def _sum_count_vectors(vectors: pa.Table) -> pa.Table:
    counts = sum(
        _get_list_values(vectors, "counts", row_index)
        for row_index in range(len(vectors))
    )
    return vectors.select(["shard", "node"])[:1].append_column(
        "counts", pa.array([counts])
    )


def _flag_top_pairs_per_id(pairs: pa.Array, counts: pa.Array) -> pa.Array:
    """Flag the pairs with the highest count for their A token ID.

    Pairs are sharded by A token ID, so the maximum within a shard is also the global maximum.
    """
    a_ids = pairs.flatten().to_numpy() >> 32
    doc_counts = counts.flatten().to_numpy()
    max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, a_ids, doc_counts)
    return to_list_array(
        doc_counts == max_counts[a_ids],
        counts_to_offsets(pairs.value_lengths().to_numpy()),
    )
