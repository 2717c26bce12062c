"""Word shingles, their MinHash signatures, and an LSH forest over those signatures.

A signature is a circular array of 16-bit MinHash labels, packed four per long. Each tree sorts all
texts by eight labels, starting at its own offset in the signature. Two texts with Jaccard
similarity ``s`` match on a label with probability ``s``, so similar texts share long prefixes and
sort next to each other.

Oversized regions (LSH buckets) can be split to any depth using extra labels computed on demand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.parity_filter import compute_parity_signatures
from musterbook.llm.texts import (
    TextBuffer,
    to_list_array,
    map_texts,
    mix64,
    counts_to_offsets,
    ranges,
    compute_rolling_hashes,
    sum_per_item,
)

# Texts that share a prefix of this many labels in a tree belong to the same branch.
BRANCH_DEPTH = 4
# Approximate number of texts in the region of a branch that is searched for a text's neighbours.
REGION_SIZE = 8

_PRODUCTS_PER_PASS = 2**18


def compute_required_trees(similarity: float, miss_rate: float) -> int:
    """Return the number of trees needed to meet ``miss_rate`` for pairs at ``similarity``.

    A pair is missed if it shares no branch in any tree.
    """
    tree_miss_rate = 1 - similarity**BRANCH_DEPTH
    return (
        math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
        if tree_miss_rate
        else 1
    )


def build_shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct of a text's distinct hashed ``shingles``, their ``size`` and ``parity``."""

    def compute_shingle_sets(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        shingles, offsets = _extract_shingles(texts, width)
        return {
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "size": np.diff(offsets),
            "parity": compute_parity_signatures(shingles, offsets),
        }

    return map_texts(
        text,
        compute_shingle_sets,
        "shingles array<long>, size long, parity array<long>",
    )


def build_minhash_sketch(text: Column | str, width: int, trees: int) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit digest and MinHash ``signature``."""
    multipliers = mix64(np.arange(BRANCH_DEPTH * trees)).astype(np.uint32) | 1

    def compute_sketches(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        shingles, offsets = _extract_shingles(texts, width)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        hashes = shingles.astype(np.uint32)
        starts = offsets[non_empty_idx]
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            minhashes[non_empty_idx, i] = np.minimum.reduceat(
                hashes * multiplier, starts
            )
        signatures = mix64(minhashes).astype(np.uint16).view(np.int64).ravel()
        return {
            "size": np.diff(offsets),
            "digest_high": sum_per_item(shingles, offsets, np.uint64).view(np.int64),
            "digest_low": sum_per_item(mix64(shingles), offsets, np.uint64).view(
                np.int64
            ),
            "signature": to_list_array(signatures, np.arange(len(texts) + 1) * trees),
        }

    schema = "size long, digest_high long, digest_low long, signature array<long>"
    return map_texts(text, compute_sketches, schema)


def find_forest_neighbours(nodes_df: DataFrame, trees: int) -> DataFrame:
    """Sort nodes into LSH trees and find each node's nearest neighbour in every tree.

    The input needs ``node``, ``size`` and ``signature`` columns. The output has one row per
    ``branch`` and ``node``, omitting known singletons. ``other`` is the node with a lower id in the
    same region that has the longest common prefix, and ``shared`` is the length of that prefix, or
    0 if there is no such node. Range partitioning spreads a skewed branch across many tasks.
    """
    sort_cols = ["tree", "head", "tail", "node"]
    paths_df = nodes_df.select(
        "*", F.posexplode("signature").alias("tree", "head")
    ).withColumn("tail", F.get("signature", (F.col("tree") + 1) % trees))
    return (
        paths_df.select(*sort_cols, "size")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            _scan, "tree int, head long, node long, size long, other long, shared long"
        )
        .select(
            F.xxhash64("tree", "head").alias("branch"),
            "node",
            "size",
            "other",
            "shared",
        )
    )


def split_regions(
    members_df: DataFrame, shingle_sets_df: DataFrame, n_labels: int
) -> DataFrame:
    """Split each ``region`` using ``n_labels`` extra MinHash labels of its nodes' ``shingles``.

    Hash functions are seeded by the region id, so they are not reused across regions or depths.
    """

    def compute_subregions(regions: pa.Array, shingles: pa.Array) -> pa.Array:
        subregion_ids = []
        for region_ids, hashes in zip(
            *(array.to_numpy(False) for array in (regions, shingles))
        ):
            multipliers = (
                mix64(mix64(region_ids)[:, None] + mix64(np.arange(n_labels))).astype(
                    np.uint32
                )
                | 1
            )
            n_passes = min(
                multipliers.size * len(hashes) // _PRODUCTS_PER_PASS + 1,
                len(region_ids),
            )
            hashes, chunks = hashes.astype(np.uint32), np.array_split(
                multipliers, n_passes
            )
            minhashes = np.concatenate(
                [(chunk[..., None] * hashes).min(axis=2) for chunk in chunks]
            )
            subregion_ids.append(
                mix64(mix64(region_ids)[:, None] + minhashes).sum(axis=1).view(np.int64)
            )
        return pa.array(subregion_ids, pa.list_(pa.int64()))

    node_regions_df = members_df.groupBy("node").agg(
        F.collect_list("region").alias("regions")
    )
    subregions = F.arrow_udf(compute_subregions, "array<long>")("regions", "shingles")
    subregions_df = node_regions_df.join(shingle_sets_df, "node").select(
        "node", subregions.alias("regions")
    )
    return subregions_df.select("node", F.explode_outer("regions").alias("region"))


def _extract_shingles(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and the per-text offsets.

    Only A-Z are lowercased. A text with 1 to ``width - 1`` words is padded to a single shingle.
    """
    is_upper = texts.data - np.uint8(ord("A")) < 26
    lowercased = TextBuffer(texts.data | (is_upper.view(np.uint8) << 5), texts.offsets)
    words = lowercased.words()
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(
        lowercased.hashes(words), np.repeat(words.offsets[1:], padding), 0
    )
    counts = np.maximum(n_words + padding - width + 1, 0)
    shingles = mix64(
        compute_rolling_hashes(hashes, width)[
            ranges(counts_to_offsets(n_words + padding)[:-1], counts)
        ]
    )
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], counts_to_offsets(
        sum_per_item(is_first_occurrence, offsets)
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_ids = batch["node"].to_numpy()
        row_idx = np.arange(len(batch))
        prefix_lengths = {
            step: _compute_common_prefix_lengths(batch, step)
            for step in range(1, REGION_SIZE + 1)
        }

        depth = np.full(len(batch), BRANCH_DEPTH)
        split_depth = np.minimum(prefix_lengths[REGION_SIZE] + 1, 2 * BRANCH_DEPTH)
        for shift in range(REGION_SIZE + 1):
            depth_slice = depth[shift : shift + len(split_depth)]
            np.maximum(depth_slice, split_depth, out=depth_slice)
        max_prefix_length = np.maximum(
            np.append(0, prefix_lengths[1]), np.append(prefix_lengths[1], 0)
        )
        depth = np.clip(max_prefix_length, BRANCH_DEPTH, depth)

        best_neighbour = node_ids.copy()
        best_length = np.zeros(len(batch), np.int64)
        for step, length in prefix_lengths.items():
            for src, dst in (
                (row_idx[step:], row_idx[:-step]),
                (row_idx[:-step], row_idx[step:]),
            ):
                is_better = (
                    length + (node_ids[dst] < best_neighbour[src]) > best_length[src]
                )
                is_better &= (length >= depth[src]) & (node_ids[dst] < node_ids[src])
                best_neighbour[src[is_better]], best_length[src[is_better]] = (
                    node_ids[dst[is_better]],
                    length[is_better],
                )

        # Always keep the first and last rows, since their branches may continue in another batch.
        keep_mask = max_prefix_length > 0
        keep_mask[[0, -1]] = True
        result = batch.drop_columns("tail").append_column("other", best_neighbour)
        yield result.append_column("shared", best_length).filter(keep_mask)


def _compute_common_prefix_lengths(paths: pa.RecordBatch, step: int) -> np.ndarray:
    """Return each path's common prefix length with the one ``step`` rows on; 0 across branches."""
    tree, head, tail = (paths[name].to_numpy() for name in ("tree", "head", "tail"))
    same_branch = (tree[step:] == tree[:-step]) & (head[step:] == head[:-step])
    tail_xor = tail[step:] ^ tail[:-step]
    return same_branch * (
        BRANCH_DEPTH + sum(tail_xor >> shift == 0 for shift in (48, 32, 16, 0))
    )
