"""Prune dissimilar pairs with no false negatives, using signatures of a few bits per shingle.

Each shingle flips one bit of its text's signature. Shingles shared by two texts cancel out, so the
Hamming distance between the signatures is a lower bound on the number of differing shingles. See
Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.texts import to_list_array, counts_to_offsets, find_run_starts
from musterbook.operators.batches import Batches, rebatch_by_group

# Target number of region members per tile. The region's outsiders are also replicated to each tile.
MEMBERS_PER_TILE = 512

_BITS_PER_SHINGLE = 4
_WORDS_PER_PASS = 2**15
_TILE_KEY = ["region", "tile"]
_PAIRS_SCHEMA = "region long, node long, other long, closeness double"


def compute_parity_signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each set's signature. Widths are powers of two, so wider ones can be XOR-folded."""
    sizes = np.diff(offsets)
    widths = 2 ** np.ceil(np.log2(np.maximum(_BITS_PER_SHINGLE * sizes, 64))).astype(
        np.int64
    )
    bit_offsets = counts_to_offsets(widths)
    bit_positions = np.repeat(bit_offsets[:-1], sizes) + (
        shingles.view(int) & np.repeat(widths - 1, sizes)
    )
    flip_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(flip_counts, bit_positions, np.uint8(1))
    return to_list_array(np.packbits(flip_counts & 1).view(np.int64), bit_offsets // 64)


def find_candidate_pairs(
    members: DataFrame, min_percent: int, closest_only: bool = False
) -> DataFrame:
    """Return possibly similar ``node`` and ``other`` pairs per ``region``, with their ``closeness``.

    Each input row has a ``node``, its ``region``, ``size``, ``parity`` and ``component``, the
    region's ``members`` count, and ``is_outsider``, which is true outside the region's largest
    component. Only outsiders are compared with the other members, and never within their own
    component. With ``closest_only``, each outsider gets at most one match per tile.
    """
    num_tiles = F.ceil(F.col("members") / MEMBERS_PER_TILE)
    home_tile = F.pmod(F.xxhash64("node"), num_tiles)
    target_tiles = F.when(
        F.col("is_outsider"), F.sequence(F.lit(0), num_tiles - 1)
    ).otherwise(F.array(home_tile))
    return (
        members.withColumn("tile", F.explode(target_tiles))
        .withColumn("is_home", F.col("tile") == home_tile)
        .select(
            *_TILE_KEY, "node", "size", "component", "is_outsider", "is_home", "parity"
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(partial(_filter_tiles, min_percent, closest_only), _PAIRS_SCHEMA)
    )


def _filter_tiles(percent: int, closest_only: bool, batches: Batches) -> Batches:
    for batch in rebatch_by_group(_TILE_KEY, batches):
        names = batch.schema.names[:-1]
        rows = np.rec.fromarrays([batch[n].to_numpy(False) for n in names], names=names)
        signatures = batch["parity"].to_numpy(zero_copy_only=False)
        tile_pairs = [
            _filter_tile(
                np.asarray(rows[start:stop]),
                signatures[start:stop],
                percent,
                closest_only,
            )
            for start, stop in pairwise(
                [*find_run_starts(rows["region"], rows["tile"]), len(rows)]
            )
        ]
        columns = [np.concatenate(parts) for parts in zip(*tile_pairs)]
        yield pa.record_batch(columns, ["region", "node", "other", "closeness"])


def _filter_tile(
    rows: np.ndarray, signatures: np.ndarray, percent: int, closest_only: bool
) -> tuple[np.ndarray, ...]:
    node = rows["node"]
    size = rows["size"]
    component = rows["component"]
    a, b = np.flatnonzero(rows["is_outsider"])[:, None], np.flatnonzero(rows["is_home"])
    pair_mask = (component[a] != component[b]) & (
        ~rows["is_outsider"][b] | (node[a] > node[b])
    )
    pair_mask &= (100 * size[a] >= percent * size[b]) & (
        100 * size[b] >= percent * size[a]
    )
    a, b = (np.broadcast_to(side, pair_mask.shape)[pair_mask] for side in (a, b))
    distances = _compute_hamming_distances(signatures, a, b)
    total_size = size[a] + size[b]
    candidates = np.flatnonzero(
        (100 + percent) * distances <= (100 - percent) * total_size
    )
    if closest_only:
        candidates = candidates[
            np.lexsort([distances[candidates] / total_size[candidates], a[candidates]])
        ]
        candidates = candidates[find_run_starts(a[candidates])]
    a, b = a[candidates], b[candidates]
    return (
        rows["region"][a],
        node[a],
        node[b],
        1 - distances[candidates] / total_size[candidates],
    )


def _compute_hamming_distances(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance after XOR-folding the wider signature to the narrower."""
    widths = np.array([len(signature) for signature in signatures])
    min_widths = np.minimum(widths[a], widths[b])
    distances = np.zeros(len(a), np.int64)
    for width in set(widths):
        pairs = np.flatnonzero(min_widths == width)
        folded = np.zeros((len(signatures), width), np.int64)
        for row in np.flatnonzero(widths >= width):
            folded[row] = np.bitwise_xor.reduce(signatures[row].reshape(-1, width))
        for chunk in np.array_split(pairs, len(pairs) * width // _WORDS_PER_PASS + 1):
            diff_bits = (
                folded.take(a[chunk], axis=0) ^ folded.take(b[chunk], axis=0)
            ).view(np.uint64)
            distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.uint32)
    return distances
