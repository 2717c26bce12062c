"""A compressed FM-index over the texts of one shard, with matching statistics queries.

The index stores the Burrows-Wheeler transform in a wavelet tree and retains neither the texts nor
their suffix array. Matching statistics are based on Ohlebusch, Gog and Kügel, "Computing matching
statistics and maximal exact matches on compressed full-text indexes", 2010.
"""

from __future__ import annotations

import numpy as np

from musterbook.llm.succinct import PrefixIntervals, RankedBits, WaveletTree
from musterbook.llm.texts import counts_to_offsets


class FMIndex:
    """An FM-index over one or more texts of non-negative symbols.

    Matches never cross text boundaries. Texts flagged as ``doubled`` are stored once, but their
    occurrences are counted twice.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doubled: np.ndarray | bool = False,
    ) -> None:
        terminated = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(terminated)
        doubled_mask = np.repeat(
            np.broadcast_to(doubled, len(offsets) - 1), np.diff(offsets) + 1
        )
        self._doubled = RankedBits.of(doubled_mask.take(suffix_array))
        self.transform = WaveletTree(terminated.take(suffix_array - 1))
        self._smaller = counts_to_offsets(np.bincount(terminated))
        self._intervals = PrefixIntervals(
            lcp.astype(np.min_scalar_type(-1 - lcp.max()))
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        min_count: int = 1,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each query text position.

        A match must occur at least ``min_count`` times; use 2 to exclude self-matches when the query
        texts are themselves indexed. All texts are scanned in lockstep from right to left. Each step
        either extends a match to the left by backward search, or trims its right end just enough
        to gain more occurrences.

        Lengths below ``min_length`` are reported as 0, so a text's scan stops early once its match
        could not reach that length even if extended to the start of the text.
        """
        lengths = np.zeros(len(symbols), np.int32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        positions = offsets[non_empty + 1] - 1
        match_lengths = np.zeros(len(positions), np.int32)
        bounds = np.repeat([[0], [self._smaller[-1]]], len(positions), axis=1)
        while len(positions):
            extended_bounds = self._prepend(symbols.take(positions) + 1, bounds)
            weighted_bounds = extended_bounds + self._doubled.rank(extended_bounds)
            can_extend = weighted_bounds[1] - weighted_bounds[0] >= min_count
            must_shorten = ~can_extend & (match_lengths > 0)
            bounds = np.where(can_extend, extended_bounds, bounds)
            match_lengths += can_extend
            lengths[positions] = match_lengths * (
                can_extend & (match_lengths >= min_length)
            )
            bounds[:, must_shorten], match_lengths[must_shorten] = self._shorten(
                bounds[:, must_shorten]
            )
            positions = positions - ~must_shorten
            active = (positions >= starts) & (
                match_lengths + positions - starts + 1 >= min_length
            )
            starts = starts[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            bounds = bounds[:, active]
        return lengths

    def _prepend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Perform one backward search step. A symbol not in the index gives an empty interval."""
        in_alphabet = symbols < len(self._smaller) - 1
        symbols = symbols * in_alphabet
        return (
            self._smaller.take(symbols) + self.transform.rank(symbols, bounds)
        ) * in_alphabet

    def _shorten(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's parent LCP interval and the parent's common prefix length."""
        left_lcp, right_lcp = self._intervals.common.take(bounds)
        boundaries = np.where(left_lcp >= right_lcp, *bounds)
        return self._intervals.around(boundaries), np.maximum(left_lcp, right_lcp)


def _build_suffix_array(terminated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each zero in the input is treated as a distinct sentinel.
    """
    sentinel_positions = np.flatnonzero(terminated == 0)
    ranks = terminated + np.int32(len(sentinel_positions))
    ranks[sentinel_positions] = np.arange(len(sentinel_positions))
    ranks_by_level: list[np.ndarray] = []
    while not ranks_by_level or ranks.max() < len(ranks) - 1:
        keys = ranks.astype(np.int64) << 32 | np.roll(
            ranks, -(2 ** len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
        suffix_array = np.argsort(keys)
        ranks = np.zeros(len(keys), np.int32)
        ranks[suffix_array[1:]] = np.cumsum(
            np.diff(keys.take(suffix_array)) != 0, dtype=np.int32
        )
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        step = (ranks.take(left) == ranks.take(right)) * 2**level
        left += step
        right += step
    return suffix_array, np.concatenate([[-1], left - suffix_array[:-1], [-1]])
