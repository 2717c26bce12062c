"""Cache token ids so that each word is tokenized once per Python worker, not once per occurrence."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from musterbook.llm.texts import Spans, TextBuffer, counts_to_offsets, ranges

Value = TypeVar("Value")

# A flat array of token ids, and the offsets that delimit each word or text.
Tokens = tuple[np.ndarray, np.ndarray]


class WorkerLocal(Generic[Value]):
    """A value initialized lazily once per Python worker and cached while its tasks keep using it."""

    def __init__(self, factory: Callable[[], Value]) -> None:
        self._build = factory
        self._slot = SparkSession.active().sparkContext.broadcast([])

    def get(self) -> Value:
        """Return this worker's value, building it on first access."""
        slot = self._slot.value
        if not slot:
            slot.append(self._build())
        return slot[0]


class WordCache:
    """A cache of token ids by word that evicts the newer half of its entries when full.

    Frequent words tend to appear early, so the older half holds most of them. ``max_bytes`` bounds
    memory usage.
    """

    _BYTES_PER_ENTRY = 130

    def __init__(
        self, encode: Callable[[list[bytes]], Tokens], max_bytes: int = 2**26
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._entries: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._bytes = np.zeros(1, np.int64)

    def tokenize(self, texts: TextBuffer, words: Spans) -> Tokens:
        """Return the token ids of each text's words, in order."""
        boundaries = np.append(0, np.column_stack([words.starts, words.stops])).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        dict_encoded = gaps_and_words.take(
            np.arange(1, len(boundaries), 2)
        ).dictionary_encode()
        entry_ids = self._find(dict_encoded.dictionary)
        starts = self._offsets[entry_ids]
        stops = self._offsets[entry_ids + 1]
        indices = dict_encoded.indices.to_numpy().astype(np.intp)
        counts = (stops - starts).take(indices)
        return (
            self._ids.take(ranges(starts.take(indices), counts)),
            counts_to_offsets(counts)[words.offsets],
        )

    def _find(self, distinct_words: pa.Array) -> np.ndarray:
        if self._bytes[-1] > self._max_bytes:
            self._keep_oldest(
                int(np.searchsorted(self._bytes, self._max_bytes // 2, "right")) - 1
            )
        words = distinct_words.to_numpy(zero_copy_only=False)
        entry_ids = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.intp, len(words)
        )
        if misses := words[entry_ids < 0].tolist():
            new_entry_ids = range(len(self._entries), len(self._entries) + len(misses))
            entry_ids[entry_ids < 0] = new_entry_ids
            token_ids, offsets = self._encode(misses)
            cumulative_bytes = (
                counts_to_offsets(
                    [len(word) + self._BYTES_PER_ENTRY for word in misses]
                )
                + 4 * offsets
            )
            self._entries.update(zip(misses, new_entry_ids))
            self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
            self._bytes = np.append(self._bytes, self._bytes[-1] + cumulative_bytes[1:])
            self._ids = np.append(self._ids, token_ids.astype(np.int32))
        return entry_ids

    def _keep_oldest(self, count: int) -> None:
        for _ in range(len(self._entries) - count):
            self._entries.popitem()
        self._offsets, self._bytes = (
            self._offsets[: count + 1],
            self._bytes[: count + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]
