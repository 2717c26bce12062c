"""Vectorized subword tokenization of a batch of words, using a Viterbi search in NumPy.

For a unigram vocabulary, the best path is the one with the highest total score. For a byte-pair
encoding (BPE) vocabulary, the scores are merge priorities. Greedy merging then yields the only path
on which every adjacent pair of pieces, encoded in isolation, is unchanged (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The same search finds that path when all other
transitions are disallowed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from musterbook.llm.texts import (
    GOLDEN_RATIO_64,
    to_code_points,
    mix64,
    offsets_to_parent_indices,
    sum_per_item,
)

_CACHE_BITS = 20
# Dropping this many low bits from a key gives its bucket, where the scan of the sorted keys starts.
_KEY_REMAINDER_BITS = 46


class Viterbi:
    """Viterbi decoder for a vocabulary that maps each piece to its score.

    Piece ids follow the vocabulary order. ``unknown``, one more than the last id, represents an
    out-of-vocabulary character.
    """

    def __init__(self, vocabulary: Mapping[str, float], byte_pair: bool) -> None:
        self.unknown = len(vocabulary)
        self._lengths = np.array([*map(len, vocabulary), 1])
        self._scores = np.array([*vocabulary.values(), min(vocabulary.values()) - 10])
        prefix_ids = {
            piece[:stop]: -1 for piece in vocabulary for stop in range(1, len(piece))
        }
        prefix_ids |= {piece: piece_id for piece_id, piece in enumerate(vocabulary)}
        keys = np.append(_keys(list(prefix_ids)), np.uint64(2**64 - 1))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = np.array([*prefix_ids.values(), -1], np.int32)[order]
        bucket_bounds = (
            np.arange(2 ** (64 - _KEY_REMAINDER_BITS), dtype=np.uint64)
            << _KEY_REMAINDER_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_bounds).astype(np.int32)
        self._merges = _MergeStates(vocabulary) if byte_pair else None
        self._memo: np.ndarray | None = None

    def split(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words and return the id of the piece ending at each code point, or -1."""
        lattice = self._lattice(code_points, offsets)
        is_continuation, has_longer_piece = np.zeros((2, len(code_points)), bool)
        for lookback in range(len(lattice) - 1, 0, -1):
            has_longer_piece |= lattice[lookback] >= 0
            is_continuation[np.flatnonzero(has_longer_piece) - lookback + 1] = True

        # Split words into independent segments at boundaries that no piece spans. Sort longest
        # first, so that segments advance in lockstep and those of equal length finish together.
        starts = np.flatnonzero(~is_continuation)
        lengths = np.diff(starts, append=len(code_points))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

        best_scores = np.zeros(len(code_points))
        last_pieces = np.zeros(len(code_points), np.intp)
        for step, num_active in enumerate(active_counts):
            pos = starts[:num_active] + step
            candidates = lattice[: step + 1, pos]
            lookback, segment = np.nonzero(candidates >= 0)
            piece = candidates[lookback, segment]
            prev_pos = pos[segment] - lookback - 1
            has_prev = lookback < step
            if self._merges is None:
                path_scores = self._scores[piece] + np.where(
                    has_prev, best_scores[prev_pos], 0
                )
            else:
                allowed = self._merges.reachable[piece]
                allowed[has_prev] &= self._stay_apart(
                    last_pieces[prev_pos[has_prev]], piece[has_prev]
                )
                path_scores = np.where(allowed, 0, -np.inf)
            score_matrix = np.full(candidates.shape[::-1], -np.inf)
            score_matrix[segment, lookback] = path_scores
            best_idx = score_matrix.argmax(axis=1)
            segments = np.arange(num_active)
            best_scores[pos], last_pieces[pos] = (
                score_matrix[segments, best_idx],
                candidates[best_idx, segments],
            )

        best_path = np.full(len(code_points), -1)
        pos = starts + lengths - 1
        while len(pos):
            best_path[pos] = last_pieces[pos]
            pos = pos - self._lengths[last_pieces[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return best_path

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is a prefix of a piece, and its exact match's id, or -1."""
        slots = self._directory.take((keys >> _KEY_REMAINDER_BITS).view(np.int64))
        pending = np.flatnonzero(self._keys.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        is_prefix = self._keys[slots] == keys
        return is_prefix, np.where(is_prefix, self._numbers[slots], -1)

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice: row ``n`` has the piece of length ``n + 1`` ending at each position, or -1."""
        char_hashes = mix64(code_points)
        pos = np.arange(len(code_points))
        is_word_start = np.zeros(len(code_points) + 1, bool)
        is_word_start[offsets] = True
        keys, rows = char_hashes, []
        while len(pos) or not rows:
            is_prefix, piece_ids = self._probe(keys)
            rows.append(np.full(len(code_points), -1, np.int32))
            rows[-1][pos] = piece_ids
            can_extend = is_prefix & ~is_word_start[pos + 1]
            pos = pos[can_extend] + 1
            keys = keys[can_extend] * GOLDEN_RATIO_64 + char_hashes[pos]
        rows[0][rows[0] < 0] = self.unknown
        return np.stack(rows)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair as the same two pieces; cached per pair."""
        if self._memo is None:
            self._memo = np.full(2**_CACHE_BITS, -1)
        pair_ids = left * (self.unknown + 1) + right
        slots = pair_ids.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(misses):
            entries[misses] = 2 * pair_ids[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority; return False where a cross-boundary merge wins."""
        merges = self._merges
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = merges.first_state[left]
        right = merges.first_state[right]
        while len(pending):
            key = (
                merges.last_key[left] * merges.first_shift[right]
                + merges.first_key[right]
            )
            piece_ids = self._probe(key)[1]
            cross_priority = np.where(piece_ids >= 0, self._scores[piece_ids], -np.inf)
            left_priority = merges.priority[left]
            right_priority = merges.priority[right]
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            advance_left = left_priority >= right_priority
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
            pending = pending[active]
        return is_compatible


class _MergeStates:
    """The precomputed BPE merge sequence of each piece: one state per merge, plus a final state.

    Each state stores the hash keys of its first and last symbols and the priority of the next merge.
    """

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        states, first_state, reachable = [], [], []
        for piece in vocabulary:
            first_state.append(len(states))
            symbols = list(piece)
            while True:
                scores = [
                    vocabulary.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                priority = max(scores, default=-np.inf)
                states.append((symbols[0], symbols[-1], priority))
                if priority == -np.inf:
                    break
                idx = scores.index(priority)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            reachable.append(len(symbols) == 1)
        first_symbols, last_symbols, priorities = zip(*states)
        # The unknown token comes last. Its keys match no string, so it is never merged.
        self.first_state = np.array([*first_state, len(states)])
        self.reachable = np.array([*reachable, True])
        self.priority = np.array([*priorities, -np.inf])
        self.first_key, self.last_key = (
            np.append(_keys(side), GOLDEN_RATIO_64)
            for side in (first_symbols, last_symbols)
        )
        self.first_shift = GOLDEN_RATIO_64 ** np.array(
            [*map(len, first_symbols), 1], np.uint64
        )


def _keys(strings: list[str]) -> np.ndarray:
    """Compute polynomial hashes, so the key of ``a + b`` can be derived from those of ``a`` and ``b``."""
    code_points, offsets = to_code_points(strings)
    exponents = (
        offsets[1:][offsets_to_parent_indices(offsets)]
        - np.arange(len(code_points))
        - 1
    )
    return sum_per_item(
        mix64(code_points) * GOLDEN_RATIO_64 ** exponents.view(np.uint64),
        offsets,
        np.uint64,
    )
