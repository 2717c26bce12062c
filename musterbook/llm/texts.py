"""Text batches stored as flat NumPy arrays, and Spark column functions that operate on them.

Ragged data is stored as one flat array plus ``offsets``: item ``i`` consists of the elements from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text per NumPy pass: small enough for the temporary arrays to stay in the CPU cache.
CHUNK_BYTES = 256 * 1024

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert per-item element counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_per_item(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each item's elements. Empty items sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index into them. Faster than ``np.unique``."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert ragged data to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to 64-bit hashes using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes in about ``log2(window_size)`` passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``hashes`` of the minimum of each sliding window.

    Only the upper 32 bits are compared, and ties go to the first occurrence.
    """
    packed_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        covered += step
    return packed_keys.astype(np.uint32)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a ``TextBuffer``, grouped by text through ``offsets``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """UTF-8 texts in one array, each terminated by a line feed so that no word spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str | bytes | None]) -> TextBuffer:
        """Copy strings or bytes into a new buffer. Nulls become empty texts."""
        array = (
            values if isinstance(values, pa.Array) else pa.array(values, pa.binary())
        )
        terminated = pc.binary_join_element_wise(
            array.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes, excluding the terminator."""
        return np.diff(self.offsets) - 1

    def strings(self) -> list[str]:
        """Decode the texts to Python strings. Invalid bytes become the replacement character."""
        view = memoryview(self.data)
        return [
            str(view[start : stop - 1], "utf-8", "replace")
            for start, stop in pairwise(self.offsets)
        ]

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        return self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 4))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. It must exclude line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        return Spans(starts, stops, np.searchsorted(starts, self.offsets))

    def lines(self) -> Spans:
        """Return line spans, splitting on line feeds and keeping empty lines."""
        stops = np.flatnonzero(self.data == 0x0A)
        return Spans(
            np.append(0, stops + 1)[:-1], stops, np.searchsorted(stops, self.offsets)
        )

    def cut(self, spans: Spans) -> pa.BinaryArray:
        """Extract the bytes of each span. The spans must be sorted and non-overlapping."""
        boundaries = np.append(0, np.column_stack([spans.starts, spans.stops])).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_spans = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return gaps_and_spans.take(np.arange(1, len(boundaries), 2))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in eight-byte blocks."""
        blocks = self.octets()
        sizes = spans.stops - spans.starts
        hashes = mix64(blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_spans] - 1) // 8
        block_offsets = 8 * ranges(1, tail_counts)
        block_sizes = np.minimum(
            np.repeat(sizes[long_spans], tail_counts) - block_offsets, 8
        )
        tail = (
            blocks[np.repeat(spans.starts[long_spans], tail_counts) + block_offsets]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        tail = mix64(mix64(tail) + block_offsets.view(np.uint64))
        hashes[long_spans] += sum_per_item(
            tail, counts_to_offsets(tail_counts), np.uint64
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a flat array of code points and per-string offsets."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, counts_to_offsets([len(string) for string in strings])


def iter_text_chunks(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes``, never splitting a text."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy() + 1
    )[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    for start, stop in pairwise([*chunk_starts.tolist(), len(values)]):
        yield slice(start, stop), TextBuffer.of(values[start:stop])


def map_texts(
    text: Column | str,
    func: Callable[[TextBuffer], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts and return a struct column with the given ``schema``.

    Only the text column is sent to Python, in Arrow batches, and no shuffle is needed.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                yield pa.record_batch(func(texts)).to_struct_array()

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply, schema)(column.cast("binary"))
