"""Suffix sampling with minimizers, and detection of long repeats by sorting the sampled suffixes.

A full suffix array is several times the size of its text. A sample of the suffixes is enough to find
long repeats, provided it depends only on content: each window selects its minimizer, the suffix
whose first eight bytes have the lowest hash. Identical windows select the same offset, so their
suffixes share a prefix and sort next to each other.

The windows around these suffixes are then compared without being enumerated. The suffixes are
sorted once by their own bytes and once by the preceding bytes in reverse. The longest common
prefixes (LCPs) of two suffixes in both directions give their maximal match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from musterbook.llm.passages import Batches, SelectedPassages, PassageRanges
from musterbook.llm.succinct import PrefixIntervals, compute_range_minima
from musterbook.llm.texts import (
    GOLDEN_RATIO_64,
    Spans,
    TextBuffer,
    iter_text_chunks,
    find_minimizers,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_starts,
)

MIN_LENGTH = 8

# Kinds of repeated range: those that meet the byte threshold, and those that qualify by word count.
BY_BYTES, BY_WORDS = 0, 1

_BYTES_PER_PASS = 2**17
_CHUNK_BYTES = 2**20
_INFINITY = 2**62


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds substrings of ``min_length`` bytes or ``min_words`` words that occur more than once.

    Words are separated by ASCII whitespace, and partial words at either end of a substring count.
    The window at a position is the shortest substring starting there that meets either threshold.
    ``min_words=0`` disables the word threshold.
    """

    min_length: int
    min_words: int = 0

    def __post_init__(self) -> None:
        if self.shortest < MIN_LENGTH:
            raise ValueError(
                f"repeats must be at least {MIN_LENGTH} bytes, not {self.shortest}"
            )

    @property
    def shortest(self) -> int:
        """The minimum window length in bytes."""
        return (
            min(self.min_length, 2 * self.min_words - 1)
            if self.min_words
            else self.min_length
        )

    @property
    def depth(self) -> int:
        """The number of leading bytes of a sampled suffix that lie inside all of its windows."""
        return max(min(self.shortest // 2, 64), MIN_LENGTH)

    def passages(self, batches: Batches) -> Batches:
        """Yield the passage spanning each sampled suffix's windows, with the suffix's ``prefix``."""
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                byte_ngrams = texts.octets()
                selected = self._elect(texts, byte_ngrams)
                kept_indices, passages = selected.rows(
                    batch[row_slice], texts, byte_ngrams[selected.anchors]
                )
                if len(kept_indices):
                    prefixes = sliding_window_view(texts.data, self.depth)[
                        selected.anchors[kept_indices]
                    ]
                    buffers = [None, pa.py_buffer(prefixes)]
                    prefix = pa.Array.from_buffers(
                        pa.binary(self.depth), len(kept_indices), buffers
                    )
                    yield passages.append_column("prefix", prefix.cast(pa.binary()))

    def repeated(self, passages: pa.RecordBatch) -> PassageRanges:
        """Return the extent of the matches around each passage's anchor, by byte or word threshold."""
        texts = TextBuffer.of(passages["text"])
        anchors = texts.offsets[:-1] + passages["anchor"].to_numpy()
        passage_ids, starts, stops = _find_maximal_matches(
            texts, passages["seed"].to_numpy(), anchors
        )
        meets_min_length = stops - starts >= self.min_length
        meets_either_threshold = self._window_stops(texts.words(), starts) <= stops
        min_starts = np.tile(anchors, (2, 1))
        max_stops = np.tile(anchors, (2, 1))
        for kind, mask in (
            (BY_BYTES, meets_min_length),
            (BY_WORDS, meets_either_threshold),
        ):
            np.minimum.at(min_starts[kind], passage_ids[mask], starts[mask])
            np.maximum.at(max_stops[kind], passage_ids[mask], stops[mask])
        kinds, passage_ids = np.nonzero(
            np.diff(max_stops - min_starts, axis=0, prepend=0)
        )
        starts, stops = (
            bounds[kinds, passage_ids] - texts.offsets[passage_ids]
            for bounds in (min_starts, max_stops)
        )
        return PassageRanges(passage_ids, starts, stops, kinds)

    def windows(self, passages: pa.RecordBatch) -> PassageRanges:
        """Return every window with a fingerprint. A window that reaches ``min_words`` first is also
        listed for each additional byte of its last word, and at ``min_length``.
        """
        texts = TextBuffer.of(passages["text"])
        counts = passages["windows"].to_numpy()
        words, starts = texts.words(), ranges(texts.offsets[:-1], counts)
        min_stops = self._window_stops(words, starts)
        max_stops = starts + self.min_length
        short_window_counts = np.clip(
            self._window_stops(words, starts + 1) - min_stops, 1, max_stops - min_stops
        )
        starts = np.append(starts, np.repeat(starts, short_window_counts))
        stops = np.append(max_stops, ranges(min_stops, short_window_counts))
        passage_ids = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = stops < texts.offsets[passage_ids + 1]
        data = texts.data.tobytes()
        passage_ids, starts, stops = (
            passage_ids[in_bounds],
            starts[in_bounds],
            stops[in_bounds],
        )
        substrings = (
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        )
        fingerprints = np.fromiter(
            map(xxhash.xxh3_64_intdigest, substrings), np.uint64
        ).view(np.int64)
        base_offsets = texts.offsets[passage_ids]
        return PassageRanges(
            passage_ids, starts - base_offsets, stops - base_offsets, fingerprints
        )

    def _elect(self, texts: TextBuffer, byte_ngrams: np.ndarray) -> SelectedPassages:
        """Select one minimizer for each run of windows that have the same candidates."""
        words = texts.words()
        candidates = self._candidates(byte_ngrams)
        entry_positions = self._first_reaching(
            words, np.append(candidates + self.depth, texts.offsets)
        )
        boundaries = np.sort(
            np.concatenate([entry_positions, candidates + 1, texts.offsets])
        )
        boundaries = boundaries[find_run_starts(boundaries)]
        text_ends = (
            texts.offsets[np.searchsorted(texts.offsets, boundaries[:-1], "right")] - 1
        )
        stops = self._window_stops(words, boundaries[:-1])
        valid_indices = np.flatnonzero(stops <= text_ends)
        starts = boundaries[valid_indices]
        text_ends = text_ends[valid_indices]
        next_starts = boundaries[valid_indices + 1]

        sort_keys = _compute_anchor_hashes(
            byte_ngrams[candidates]
        ) >> 32 << 32 | candidates.view(np.uint64)
        candidate_stops = np.searchsorted(
            candidates, stops[valid_indices] - self.depth, "right"
        )
        minimizers = compute_range_minima(
            sort_keys, np.searchsorted(candidates, starts), candidate_stops
        ).astype(np.uint32)
        run_starts = find_run_starts(minimizers)
        next_starts = next_starts[np.append(run_starts, len(minimizers))[1:] - 1]
        stops = np.minimum(next_starts - 1 + self.min_length, text_ends[run_starts])
        return SelectedPassages(
            starts[run_starts],
            stops,
            minimizers[run_starts].astype(int),
            next_starts - starts[run_starts],
        )

    def _candidates(self, byte_ngrams: np.ndarray) -> np.ndarray:
        """Return the minimizers of minimum-length windows; longer windows always select one of these."""
        window_size = self.shortest - self.depth + 1
        chunks = [np.zeros(0, np.int64)]
        for offset in range(0, len(byte_ngrams) - window_size + 1, _BYTES_PER_PASS):
            hashes = _compute_anchor_hashes(
                byte_ngrams[offset : offset + _BYTES_PER_PASS + window_size - 1].copy()
            )
            minimizers = find_minimizers(hashes, window_size)
            chunks.append(
                minimizers[find_run_starts(minimizers)].astype(np.int64) + offset
            )
        minimizers = np.concatenate(chunks)
        return minimizers[find_run_starts(minimizers)]

    def _window_stops(self, words: Spans, starts: np.ndarray) -> np.ndarray:
        """Return the stop offset of the window at each start, which may be past the end of its text."""
        stops = starts + self.min_length
        if not self.min_words:
            return stops
        last_words = np.searchsorted(words.stops, starts, "right") + self.min_words - 1
        return np.minimum(
            stops, np.append(words.starts, _INFINITY).take(last_words, mode="clip") + 1
        )

    def _first_reaching(self, words: Spans, stops: np.ndarray) -> np.ndarray:
        """Return the earliest start whose window reaches each of ``stops``."""
        starts = np.maximum(stops - self.min_length, 0)
        if not self.min_words:
            return starts
        skipped_words = np.searchsorted(words.starts, stops - 1) - self.min_words + 1
        return np.maximum(
            starts, np.append(0, words.stops).take(skipped_words, mode="clip")
        )


def _compute_anchor_hashes(byte_ngrams: np.ndarray) -> np.ndarray:
    """Hash 8-byte n-grams, giving the highest value to padding such as ``-=-=-=-=`` or spaces."""
    return ~(((byte_ngrams ^ byte_ngrams >> 16) << 16) * GOLDEN_RATIO_64)


def _find_maximal_matches(
    texts: TextBuffer, seeds: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of matches through the anchors, including the longest.

    Suffixes preceded by the same bytes form an LCP interval in the backward sort order. Within an
    interval, each suffix has its longest match with a neighbour in the forward sort order.
    """
    num_texts, num_bytes = len(texts), len(texts.data)
    forward_order, forward_lcp = _sort_strings(
        texts.data, seeds, anchors, texts.offsets[1:] - 1
    )
    backward_order, backward_lcp = _sort_strings(
        texts.data[::-1], seeds, num_bytes - anchors, num_bytes - texts.offsets[:-1]
    )
    lcp_indices = np.flatnonzero(backward_lcp >= 0)
    interval_starts, interval_stops = PrefixIntervals(backward_lcp).around(lcp_indices)
    unique_intervals = np.unique(
        interval_starts * (num_texts + 1) + interval_stops, return_index=True
    )[1]
    sizes = (interval_stops - interval_starts)[unique_intervals]
    member_ranks = np.argsort(forward_order)[
        backward_order[ranges(interval_starts[unique_intervals], sizes)]
    ]
    interval_ids, ranks = np.divmod(
        np.sort(
            offsets_to_parent_indices(counts_to_offsets(sizes)) * num_texts
            + member_ranks
        ),
        num_texts,
    )
    pairs = np.flatnonzero(np.diff(interval_ids) == 0)
    left_lengths = np.tile(
        backward_lcp[lcp_indices[unique_intervals]][interval_ids[pairs]], 2
    )
    right_lengths = np.tile(
        compute_range_minima(forward_lcp, ranks[pairs] + 1, ranks[pairs + 1] + 1), 2
    )
    text_ids = forward_order[np.append(ranks[pairs], ranks[pairs + 1])]
    return text_ids, anchors[text_ids] - left_lengths, anchors[text_ids] + right_lengths


def _sort_strings(
    data: np.ndarray, seeds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by seed and bytes, and the LCP array with -1 at seed boundaries."""
    sizes = stops - starts
    width = sizes.max() + 1
    strings = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    strings *= np.arange(width) < sizes[:, None]
    order = np.argsort(sizes)
    for key in (strings.view(f"S{width}").ravel(), seeds):
        order = order[np.argsort(key[order], kind="stable")]
    strings, sizes = strings[order], sizes[order]
    mismatches = strings[1:] != strings[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return order, np.concatenate(
        [[-1], np.where(np.diff(seeds[order]) == 0, lcp, -1), [-1]]
    )
