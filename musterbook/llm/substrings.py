"""Exact substring deduplication of repeated word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content: each
window of words is assigned by its minimizer, the lowest-hashing n-gram of a third of its length.
All occurrences of a window therefore land in the same shard (see ``passages``). Each shard builds a
compressed FM-index of its passages and queries it with those same passages. A span is removed when
its matching statistic reaches the window length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.fm_index import FMIndex
from musterbook.llm.passages import (
    PASSAGE_SCHEMA,
    Batches,
    SelectedPassages,
    PassageRanges,
    deduplicate_texts,
    group_ranges_by_row,
    find_repeated_ranges,
)
from musterbook.llm.rows import ROW_KEY, build_row_key, small_batches
from musterbook.llm.texts import (
    Spans,
    TextBuffer,
    iter_text_chunks,
    to_list_array,
    find_minimizers,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    compute_rolling_hashes,
    find_run_starts,
)
from musterbook.operators import join_summary
from musterbook.storage import Scratch, materialize, shuffles_released

_CHUNK_BYTES = 2**20
_BATCH_BYTES = 2 * _CHUNK_BYTES
_RESULT_SCHEMA = "n_words long, spans array<struct<start:long,stop:long>>, kept binary"


def find_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the repeated ``spans`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace and words are compared exactly, ignoring the whitespace
    between them. A word is repeated if it is part of a sequence of ``window`` words that also occurs
    at another position, in the same text or a different one. Every occurrence is removed, including
    the first, so no tie-breaking is needed. ``spans`` holds the maximal runs of repeated words as
    word indices ``[start, stop)``, and ``kept`` holds the remaining words joined by single spaces.

    Null and empty texts have no words. Rows are distinguished regardless of their IDs, so a
    duplicate row counts as another occurrence. Texts are never truncated, but each needs about 20
    times its size in task memory. Other columns are ignored, and empty input gives an empty result.
    """
    ranges_by_row = _find_repeated_windows(docs, window)
    texts = docs.select(*build_row_key(), "doc_id", F.col("text").cast("binary"))
    joined = join_summary(texts, ranges_by_row, ROW_KEY, "left").select(
        "doc_id", "text", "ranges"
    )
    result = joined.mapInArrow(
        _remove_repeats_in_batches,
        f"{joined.select('doc_id').schema.toDDL()}, {_RESULT_SCHEMA}",
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated words from ``text``, keeping all rows and columns regardless of their names.

    Repeats are defined as in ``find_repeated_words``. Each run is removed from its first word
    through its last. All other bytes are preserved, so line breaks and indentation remain and no
    two words are merged. Null texts stay null, and empty input gives an empty result.
    """
    keyed_rows = docs.select(*build_row_key(), F.struct("*").alias("row"))
    original_text = F.col("row.text").cast("binary")
    has_repeats = F.col("ranges").isNotNull()
    remaining_text = F.arrow_udf(_remove_word_runs, "binary")(
        F.when(has_repeats, original_text), "ranges"
    )
    text = F.when(has_repeats, F.col("rest")).otherwise(original_text).cast("string")
    return (
        join_summary(keyed_rows, _find_repeated_windows(docs, window), ROW_KEY, "left")
        .withColumn("rest", remaining_text)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the repeated byte ``ranges`` by row key, omitting rows without repeats."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    spark = docs.sparkSession
    matcher = WordMatcher(window)
    texts = docs.select(*build_row_key(), F.col("text").cast("binary"))
    with small_batches(spark, _BATCH_BYTES), shuffles_released(spark), Scratch(
        spark
    ) as scratch:
        passages = texts.mapInArrow(matcher.passages, f"{PASSAGE_SCHEMA}, seed long")
        repeated_ranges = find_repeated_ranges(
            scratch, texts, scratch.table(passages), matcher
        )
        return materialize(group_ranges_by_row(repeated_ranges))


@dataclass(frozen=True)
class WordMatcher:
    """Finds sequences of ``window`` words that occur more than once in a shard."""

    window: int

    def passages(self, batches: Batches) -> Batches:
        """Group each text's consecutive windows into passages that share a minimizer seed."""
        seed_words = max(self.window // 3, 1)
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                words = texts.words()
                if not len(starts := self._window_starts(words)):
                    continue
                hashes = mix64(compute_rolling_hashes(texts.hashes(words), seed_words))
                minimizers = find_minimizers(hashes, self.window - seed_words + 1).take(
                    starts
                )
                run_starts = find_run_starts(minimizers)
                counts = np.diff(run_starts, append=len(starts))
                first_words = starts[run_starts]
                stops = words.stops[first_words + counts + self.window - 2]
                anchors = words.starts[minimizers[run_starts]]
                seeds = mix64(hashes[minimizers[run_starts]])
                selected = SelectedPassages(
                    words.starts[first_words], stops, anchors, counts
                )
                kept_indices, passages = selected.rows(batch[row_slice], texts, seeds)
                yield passages.append_column("seed", seeds[kept_indices].view(np.int64))

    def repeated(self, passages: pa.RecordBatch) -> PassageRanges:
        """Find repeated ranges by querying an FM-index of the distinct passages with each of them.

        Passages that have duplicates are marked as doubled in the index.
        """
        first_indices, distinct_ids, copy_counts = deduplicate_texts(passages["text"])
        texts = TextBuffer.of(passages["text"].take(first_indices))
        words = texts.words()
        symbols = texts.cut(words).dictionary_encode().indices.to_numpy()
        index = FMIndex(symbols, words.offsets, doubled=copy_counts > 1)
        lengths = index.matching_statistics(
            symbols, words.offsets, 2, min_length=self.window
        )

        is_maximal = lengths >= np.append(0, lengths[:-1])
        starts = np.flatnonzero((lengths >= self.window) & is_maximal)
        offsets = np.searchsorted(starts, words.offsets)
        counts = np.diff(offsets)[distinct_ids]
        passage_ids = offsets_to_parent_indices(counts_to_offsets(counts))
        starts = starts[ranges(offsets[distinct_ids], counts)]
        base_offsets = texts.offsets[distinct_ids[passage_ids]]
        stops = words.stops[starts + lengths[starts] - 1]
        kinds = np.zeros_like(passage_ids)
        return PassageRanges(
            passage_ids,
            words.starts[starts] - base_offsets,
            stops - base_offsets,
            kinds,
        )

    def windows(self, passages: pa.RecordBatch) -> PassageRanges:
        """Return the byte range of every window, with a fingerprint of its words."""
        texts = TextBuffer.of(passages["text"])
        words = texts.words()
        starts = self._window_starts(words)
        passage_ids = offsets_to_parent_indices(words.offsets)[starts]
        base_offsets = texts.offsets[passage_ids]
        stops = words.stops[starts + self.window - 1]
        fingerprints = compute_rolling_hashes(texts.hashes(words), self.window)[
            starts
        ].view(np.int64)
        return PassageRanges(
            passage_ids,
            words.starts[starts] - base_offsets,
            stops - base_offsets,
            fingerprints,
        )

    def _window_starts(self, words: Spans) -> np.ndarray:
        return ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        )


def _remove_repeats_in_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield _remove_repeated_words(texts, batch["ranges"][row_slice]).add_column(
                0, "doc_id", batch["doc_id"][row_slice]
            )
    pa.default_memory_pool().release_unused()


def _find_covered_runs(
    texts: TextBuffer, words: Spans, found: pa.ListArray
) -> tuple[np.ndarray, Spans]:
    """Return a mask of the words covered by ``found``, and their maximal runs as word indices."""
    base_offsets = np.repeat(
        texts.offsets[:-1], found.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for field_name, delta in (("start", 1), ("stop", -1)):
        positions = base_offsets + found.flatten().field(field_name).to_numpy()
        np.add.at(coverage_deltas, np.searchsorted(words.starts, positions), delta)
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    text_ids = offsets_to_parent_indices(words.offsets)

    run_starts = find_run_starts(is_covered, text_ids)
    starts = run_starts[is_covered[run_starts]]
    stops = np.append(run_starts, len(is_covered))[1:][is_covered[run_starts]]
    return is_covered, Spans(starts, stops, np.searchsorted(starts, words.offsets))


def _remove_word_runs(values: pa.Array, found: pa.Array) -> pa.Array:
    """Remove the runs of repeated words from each text, preserving all other bytes."""
    results = [pa.array([], pa.binary())]
    for row_slice, texts in iter_text_chunks(values, _CHUNK_BYTES):
        words = texts.words()
        _, runs = _find_covered_runs(texts, words, found[row_slice])
        kept_spans = Spans(
            np.insert(
                words.stops[runs.stops - 1], runs.offsets[:-1], texts.offsets[:-1]
            ),
            np.insert(
                words.starts[runs.starts], runs.offsets[1:], texts.offsets[1:] - 1
            ),
            runs.offsets + np.arange(len(texts) + 1),
        )
        results.append(
            pc.binary_join(
                to_list_array(texts.cut(kept_spans), kept_spans.offsets), b""
            )
        )
    return pa.concat_arrays(results)


def _remove_repeated_words(texts: TextBuffer, found: pa.ListArray) -> pa.RecordBatch:
    """Convert each text's byte ranges to word spans, and join the remaining words with spaces."""
    words = texts.words()
    is_covered, runs = _find_covered_runs(texts, words, found)
    word_offsets = words.offsets[offsets_to_parent_indices(runs.offsets)]
    bounds = [runs.starts - word_offsets, runs.stops - word_offsets]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    kept_indices = np.flatnonzero(~is_covered)
    kept_words = Spans(
        words.starts[kept_indices],
        words.stops[kept_indices],
        np.searchsorted(kept_indices, words.offsets),
    )
    columns = {
        "n_words": np.diff(words.offsets),
        "spans": to_list_array(spans, runs.offsets),
        "kept": pc.binary_join(
            to_list_array(texts.cut(kept_words), kept_words.offsets), b" "
        ),
    }
    return pa.record_batch(columns)
