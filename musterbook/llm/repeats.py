"""Exact substring deduplication: remove long repeated passages using a ``SuffixIndex``."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from musterbook.llm.passages import group_ranges_by_row
from musterbook.llm.rows import ROW_KEY, build_row_key
from musterbook.llm.suffix_index import SuffixIndex
from musterbook.llm.suffixes import BY_BYTES
from musterbook.operators import join_summary
from musterbook.storage import materialize, shuffles_released, temporary_folder

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": _SPANS_TYPE,
        "kept": pa.binary(),
        "passages": _SPANS_TYPE,
        "text": pa.binary(),
    }
)

_Range = tuple[int, int]


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    min_words: int = 0,
    index: SuffixIndex | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``spans``, ``kept``, ``passages`` and ``text`` for each row of ``docs``.

    Texts are compared as UTF-8 bytes. A byte is repeated if it falls in a ``min_length``-byte
    substring that also occurs at another position, in the same text or a different one. Every
    occurrence counts, including the first, so no tie-breaking is needed. ``spans`` holds the
    maximal ``[start, stop)`` ranges of repeated bytes, and ``kept`` the bytes outside them.
    ``passages`` also includes shorter repeats of ``min_words`` words and is expanded to character
    boundaries. ``text`` is the input with ``passages`` removed, and remains valid UTF-8.

    Null text is treated as empty, but its output ``text`` stays null. Rows are distinguished
    regardless of their ids, so a duplicate row counts as another occurrence. Texts are never
    truncated, but a task needs about 20 times a text's size in memory. Other columns are ignored,
    and empty input produces an empty result.

    Documents are added to a temporary index in ``batches`` batches, which doesn't affect the result.
    If a persisted ``index`` that already contains them is given, its settings are used instead, and
    the documents are also matched against everything else in it.
    """
    deduplicated = _remove_repeated_spans(
        docs.select("doc_id", "text"), min_length, batches, min_words, index
    )
    return deduplicated.select("row.doc_id", "spans", "kept", "passages", "text")


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    min_words: int = 0,
    index: SuffixIndex | None = None,
) -> DataFrame:
    """Replace ``text`` with the deduplicated text from ``find_repeats``.

    All rows and all other columns are preserved, regardless of column names.
    """
    deduplicated = _remove_repeated_spans(docs, min_length, batches, min_words, index)
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_repeated_spans(
    docs: DataFrame,
    min_length: int,
    batches: int,
    min_words: int,
    index: SuffixIndex | None,
) -> DataFrame:
    """Return each input as a ``row`` struct alongside the fields of ``_REMOVAL_RESULT_TYPE``.

    Only texts that contain repeats are sent to the Python UDF.
    """
    if index is None:
        ranges_by_row = _find_ranges_with_temp_index(
            docs, min_length, batches, min_words
        )
    else:
        ranges_by_row = group_ranges_by_row(index.ranges())
    text_bytes = F.col("row.text").cast("binary")
    has_repeats = F.col("ranges").isNotNull()
    removal_result = F.arrow_udf(
        _remove_ranges_from_texts, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )(F.when(has_repeats, text_bytes), "ranges")
    return (
        join_summary(
            docs.select(*build_row_key(), F.struct("*").alias("row")),
            ranges_by_row,
            ROW_KEY,
            "left",
        )
        .withColumn("cut", removal_result)
        .select(
            "row",
            "cut.spans",
            F.coalesce(F.when(~has_repeats, text_bytes), "cut.kept").alias("kept"),
            "cut.passages",
            F.when(has_repeats, F.col("cut.text"))
            .otherwise(text_bytes)
            .cast("string")
            .alias("text"),
        )
    )


def _find_ranges_with_temp_index(
    docs: DataFrame, min_length: int, batches: int, min_words: int
) -> DataFrame:
    """Find each row's repeated ranges using a temporary index of ``docs``, then delete the index."""
    spark = docs.sparkSession
    temp_dir = temporary_folder(spark)
    try:
        index = SuffixIndex(spark, temp_dir.path, min_length, min_words)
        index.add(docs, batches=batches)
        index.confirm(docs)
        with shuffles_released(spark):
            return materialize(group_ranges_by_row(index.ranges()))
    finally:
        temp_dir.remove()


def _remove_ranges_from_texts(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into spans and remove those spans from the text."""
    all_ranges = zip(*(field.to_pylist() for field in found.flatten().flatten()))
    results = []
    for scalar, count in zip(texts, found.value_lengths().fill_null(0).to_pylist()):
        text, text_ranges = scalar.as_py() or b"", list(islice(all_ranges, count))
        spans = _merge_ranges(
            (start, stop) for start, stop, kind in text_ranges if kind == BY_BYTES
        )
        passages = _merge_ranges((start, stop) for start, stop, _ in text_ranges)
        passages = _merge_ranges(
            _align_to_char_boundaries(text, *passage) for passage in passages
        )
        results.append(
            (spans, _strip_spans(text, spans), passages, _strip_spans(text, passages))
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merge_ranges(found: Iterable[_Range]) -> list[_Range]:
    """Merge sorted ranges that overlap or are adjacent."""
    spans: list[_Range] = []
    for start, stop in found:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
        else:
            spans.append((start, stop))
    return spans


def _align_to_char_boundaries(text: bytes, start: int, stop: int) -> _Range:
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _strip_spans(text: bytes, spans: list[_Range]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
