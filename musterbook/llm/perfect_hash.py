"""Minimal perfect hashing of 64-bit keys, storing the keys to verify each lookup.

Keys are hashed into a bit array with two bits per key. Keys without collisions are placed, and the
rest are rehashed into a smaller array at the next level. A key's slot is the rank of its bit. See
Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key
sets", 2017.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from musterbook.llm.succinct import RankedBits
from musterbook.llm.texts import factorize, mix64


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one map from ``n`` keys to the slots ``0 .. n - 1``; ``keys`` is in slot order."""

    widths: np.ndarray
    bits: RankedBits
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the distinct keys. The result is independent of their order."""
        pending = factorize(keys)[0]
        levels = [np.zeros(0, bool)]
        placed_keys = [pending[:0]]
        while len(pending):
            positions = _hash_to_positions(pending, len(levels) - 1, 2 * len(pending))
            levels.append(np.bincount(positions, minlength=2 * len(pending)) == 1)
            no_collision = levels[-1][positions]
            placed_keys.append(
                pending[no_collision][np.argsort(positions[no_collision])]
            )
            pending = pending[~no_collision]
        widths = np.array([len(level) for level in levels[1:]], np.int64)
        return cls(
            widths, RankedBits.of(np.concatenate(levels)), np.concatenate(placed_keys)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, width in enumerate(self.widths.tolist()):
            if not len(pending):
                break
            positions = level_offset + _hash_to_positions(keys[pending], level, width)
            is_hit = self.bits.get(positions)
            hit_idx = pending[is_hit]
            ranks = self.bits.rank(positions[is_hit])
            slots[hit_idx] = np.where(self.keys[ranks] == keys[hit_idx], ranks, -1)
            pending = pending[~is_hit]
            level_offset = level_offset + width
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = mix64(keys.view(np.uint64) ^ mix64(np.array([level])))
    return ((hashes >> 32) * np.uint64(width) >> 32).view(np.int64)
