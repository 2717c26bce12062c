"""Succinct data structures for vectorized rank and range queries in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from musterbook.llm.texts import counts_to_offsets


@dataclass(frozen=True)
class RankedBits:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> RankedBits:
        """Build a bit vector from a boolean array."""
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls.of_words(packed.view("<u8"))

    @classmethod
    def of_words(cls, words: np.ndarray) -> RankedBits:
        """Build a bit vector from already packed 64-bit words."""
        return cls(words, counts_to_offsets(np.bitwise_count(words)).astype(np.int32))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words.take(positions >> 6) >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        word_indices = positions >> 6
        lower_bits = (
            self.words.take(word_indices) << 1 << (~positions & 63).astype(np.uint64)
        )
        return self.ones_before.take(word_indices) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A symbol sequence stored as levels of bit vectors, in space close to its entropy.

    Symbols are Shannon-coded, so frequent ones have shallow leaves. The nodes of each level share
    one bit vector, with zeros before ones, as in Claude et al., "The wavelet matrix", 2015. Leaves
    are the last nodes of their level, so the next level is simply shorter.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        used_symbols = np.flatnonzero(counts)
        self._depths = np.zeros(len(counts), np.uint8)
        self._depths[used_symbols] = np.maximum(
            np.ceil(np.log2(len(symbols) / counts[used_symbols])), 1
        )
        self._codes = np.zeros(len(counts), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max(initial=0)):
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes = np.append(nodes, nodes | 1 << level)
            nodes, self._codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self._levels: list[tuple[RankedBits, int]] = []
        codes = self._codes.take(symbols)
        for level in range(self._depths.max(initial=0)):
            bits = (codes & 1 << level).astype(bool)
            zeros = codes.compress(~bits)
            ones = codes.compress(bits)
            self._levels.append((RankedBits.of(bits), len(zeros)))
            codes = np.append(zeros, ones)[: counts[self._depths > level + 1].sum()]
        alphabet = np.arange(len(counts))
        self._origins = self._descend(alphabet, np.zeros((1, len(counts)), np.int32))[0]

    @property
    def bits(self) -> int:
        """The total size of all levels, in bits."""
        return sum(64 * len(bits.words) for bits, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before ``positions``, which has one column per symbol."""
        ranks = self._descend(symbols, positions) - self._origins.take(symbols)
        return ranks * (self._depths.take(symbols) > 0)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths.take(symbols)
        order = np.argsort(depths, kind="stable")
        codes = self._codes.take(symbols.take(order))
        level_positions = positions.take(order, axis=1)
        active_starts = np.searchsorted(
            depths.take(order), np.arange(depths.max(initial=0)), "right"
        )
        for level, ((bits, num_zeros), first_active) in enumerate(
            zip(self._levels, active_starts)
        ):
            active_positions = level_positions[:, first_active:]
            num_ones = bits.rank(active_positions)
            active_positions -= num_ones
            active_positions += (codes[first_active:] >> level & 1) * (
                num_zeros + num_ones - active_positions
            )
        result = np.empty_like(level_positions)
        result[:, order] = level_positions
        return result


class PrefixIntervals:
    """Finds LCP intervals: ranges of sorted strings that share a prefix.

    ``common[i]`` is the length of the longest common prefix (LCP) of strings ``i - 1`` and ``i``.
    The first and last entries are negative sentinels.
    """

    def __init__(self, lcp: np.ndarray) -> None:
        self.common = lcp
        self._forward = _build_min_segment_tree(lcp)
        self._backward = _build_min_segment_tree(lcp[::-1])

    def around(self, lcp_indices: np.ndarray) -> np.ndarray:
        """Return the start and stop of the strings that share each adjacent pair's common prefix."""
        prefix_lengths = self.common.take(lcp_indices)
        last_index = len(self.common) - 1
        starts = last_index - _find_next_smaller(
            self._backward, last_index - lcp_indices, prefix_lengths
        )
        return np.stack(
            [starts, _find_next_smaller(self._forward, lcp_indices, prefix_lengths)]
        )


def compute_range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each range ``[start, stop)``. Ranges must not be empty."""
    levels = np.frexp(stops - starts)[1] - 1
    minima = np.empty(len(starts), values.dtype)
    for level in range(levels.max(initial=-1) + 1):
        query_indices = np.flatnonzero(levels == level)
        width = 2**level
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[stops[query_indices] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


def _build_min_segment_tree(values: np.ndarray) -> np.ndarray:
    """Build a min segment tree as an array, with the children of node ``i`` at ``2i, 2i + 1``."""
    levels = [np.resize(values, 2 ** len(values).bit_length())]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def _find_next_smaller(
    tree: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the first index after each position whose value is below its bound. One must exist."""
    first_leaf = len(tree) // 2
    nodes = positions + first_leaf + 1
    active = np.flatnonzero(tree.take(nodes) >= bounds)
    while len(active):
        next_nodes = nodes[active] + 1
        nodes[active] = next_nodes = next_nodes // (next_nodes & -next_nodes)
        active = active[tree.take(next_nodes) >= bounds[active]]
    active = np.flatnonzero(nodes < first_leaf)
    while len(active):
        child = 2 * nodes[active]
        nodes[active] = child = child + (tree.take(child) >= bounds[active])
        active = active[child < first_leaf]
    return nodes - first_leaf
