"""Tests for repeated passages against brute-force window counts, and for suffix index levels."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from musterbook.llm import (
    SuffixIndex,
    find_repeats,
    passages,
    remove_repeats,
    suffix_index,
)
from musterbook.llm.definitions import REPEATED_PASSAGES_SQL
from musterbook.llm.queries import repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    sort_rows,
    collect_rows,
    run_sql,
    settings,
    stopping_at,
)

BYTE_MODE_COLUMNS = ["doc_id", "spans", "kept"]


def reference_dedup_by_windows(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    windows_by_doc = [
        [hash(t[n : n + window_size]) for n in range(len(t) - window_size + 1)]
        for t in texts
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows_by_doc):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        cleaned_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                cleaned_bytes,
            )
        )
    return sort_rows(results)


def reference_dedup_by_suffix_array(rows, min_length, min_words):
    """Remove repeats that meet the byte or word threshold from each text, using a full suffix array."""
    texts = [(text or "").encode() for _, text in rows]
    suffixes = [
        (t[offset : offset + min_length], n, offset)
        for n, t in enumerate(texts)
        for offset in range(len(t))
    ]
    removal_masks = [bytearray(len(text)) for text in texts]
    for adjacent_pair in pairwise(sorted(suffixes)):
        prefix = commonprefix([suffix for suffix, _, _ in adjacent_pair])
        if len(prefix) == min_length or len(prefix.split()) >= min_words:
            for _, n, offset in adjacent_pair:
                removal_masks[n][offset : offset + len(prefix)] = b"x" * len(prefix)
    results = []
    for (doc_id, text), mask_iter in zip(rows, map(iter, removal_masks)):
        cleaned_text = "".join(
            c for c in text or "" if not sum(next(mask_iter) for _ in c.encode())
        )
        results.append((doc_id, text and cleaned_text))
    return sort_rows(results)


def test_spans_match_brute_force(spark):
    passage = generate_text(0, 400)
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b" * 400,
        "c" * 401,
        long_text,
        long_text[524_000:525_000],
        generate_text(2, 90, "cc") * 2,
    ]
    for start, size in ((0, 399), (500, 400), (1000, 401)):
        texts += [f"{n}{passage[start : start + size]}{n}" for n in range(2)]
    texts += [passage[1500:1750], passage[1750:2000], passage[1500:2000]]
    texts += [
        f"{generate_text(n, 30)} {generate_text(3, 80)} {generate_text(n, 9, 'bb')}"
        for n in range(10, 70)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 80)),
        (0, generate_text(4, 99)),
        *[(1, generate_text(5, 99))] * 2,
    ]
    assert collect_rows(
        find_repeats(make_documents(spark, rows)), *BYTE_MODE_COLUMNS
    ) == reference_dedup_by_windows(rows, 400)


@pytest.mark.parametrize("length, batches", [(8, 1), (19, 3)])
def test_dense_repeats_are_exact_when_seeds_are_split(
    spark, monkeypatch, length, batches
):
    rng = Random(length)
    alphabet = "ab" if length > 8 else "abcé"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(300)))) for n in range(60)
    ]
    monkeypatch.setattr(passages, "SHARD_BYTES", 1000)
    monkeypatch.setattr(passages, "SEED_BYTES", 50)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = collect_rows(
            find_repeats(make_documents(spark, rows), length, batches),
            *BYTE_MODE_COLUMNS,
        )
    assert actual == reference_dedup_by_windows(rows, length)


@pytest.mark.parametrize("seed_bytes", [400, 10**6])
def test_word_and_byte_repeats_match_reference(spark, monkeypatch, seed_bytes):
    rng = Random(0)
    fragments = ["a ", "b ", "é\n", "  ", "cccccc", "ĩ"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(80)
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    monkeypatch.setattr(passages, "SHARD_BYTES", 5000)
    monkeypatch.setattr(passages, "SEED_BYTES", seed_bytes)
    result_df = find_repeats(
        make_documents(spark, rows), min_length=25, batches=2, min_words=5
    )
    assert collect_rows(result_df, *BYTE_MODE_COLUMNS) == reference_dedup_by_windows(
        rows, 25
    )
    assert collect_rows(result_df, "doc_id", "text") == reference_dedup_by_suffix_array(
        rows, 25, 5
    )


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ö" and "ü" share their first.
    rows = [
        (1, f"Aé{generate_text(0, 90)}öB", "aa"),
        (2, f"Cĩ{generate_text(0, 90)}üD"),
        (3, None),
        (4, ""),
    ]
    expected_df = make_documents(
        spark, [(1, "AB", "aa"), (2, "CD"), (3, None), (4, "")]
    )
    assert collect_result(
        remove_repeats(make_documents(spark, rows), batches=1)
    ) == collect_result(expected_df)


def test_removes_spans_meeting_word_or_byte_threshold(spark):
    def make_short_words(letter, count):
        return " ".join(f"{letter}{n:03}" for n in range(count))

    cjk_text = "".join(chr(0x4E00 + n) for n in range(300))
    removed_passages = [make_short_words("a", 50), cjk_text[:134]]
    retained_passages = [make_short_words("b", 49), cjk_text[167:]]
    removed_passages.append(" ".join(Random(0).choices("abcdefgh", k=50)))
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in removed_passages + retained_passages
        for delimiter in "XY"
    ]
    docs_df = make_documents(spark, enumerate(texts))
    cleaned_df = remove_repeats(docs_df, batches=1, min_words=50)
    assert collect_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(["XX", "YY"] * 3 + texts[6:])
    )


def test_index_compacts_levels_and_finds_new_matches_per_batch(spark, tmp_path):
    rows = list(
        enumerate(
            [
                generate_text(0, 99),
                generate_text(1, 99),
                generate_text(0, 99),
                generate_text(0, 99),
                generate_text(1, 99),
            ]
        )
    )
    level_sizes = []
    matched_ids = [set()]
    tables_before = spark.catalog.listTables()
    for i, row in enumerate(rows):
        index = SuffixIndex(spark, str(tmp_path))
        index.add(make_documents(spark, [row]))
        index.confirm(make_documents(spark, rows[: i + 1]))
        matched_ids.append({match.row_id for match in index.ranges().collect()})
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert [new - old for old, new in pairwise(matched_ids)] == [
        set(),
        set(),
        {0, 2},
        {3},
        {1, 4},
    ]
    assert len(index.unused_folders()) == 5
    assert spark.catalog.listTables() == tables_before


def test_incremental_indexing_matches_full_run(spark, tmp_path, monkeypatch):
    def make_row_with_excerpt(n):
        start = Random(n).randrange(20_000)
        return (
            n,
            f"{generate_text(n, 40, 'bb')} {generate_text(0, 4000)[start : start + 700]} {generate_text(n, 40, 'cc')}",
        )

    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_SHARD", 40)
    monkeypatch.setattr(suffix_index, "MAX_SHARD_GROWTH", 1)
    first_batch = [*map(make_row_with_excerpt, range(30)), (-1, None)]
    second_batch = [*map(make_row_with_excerpt, range(28, 70))]
    initial_index = SuffixIndex(
        spark, str(tmp_path / "an index's folder"), min_words=50
    )
    initial_index.add(make_documents(spark, first_batch), "earlier", batches=2)
    initial_index.confirm(make_documents(spark, first_batch))

    corpus_df = make_documents(spark, first_batch + second_batch)
    index = SuffixIndex(spark, str(tmp_path / "an index's folder"), min_words=50)
    with stopping_at("publish_text"):
        index.add(make_documents(spark, second_batch), "later")
    for _ in range(2):
        index.add(make_documents(spark, second_batch), "later")
    with pytest.raises(ValueError, match="aren't confirmed"):
        find_repeats(corpus_df, index=index)
    with pytest.raises(ValueError, match="texts have changed"):
        index.confirm(make_documents(spark, second_batch))
    index.confirm(corpus_df)

    assert index.level_sizes == [2, 1]
    result_df = find_repeats(corpus_df, index=index)
    assert collect_rows(result_df, *BYTE_MODE_COLUMNS) == reference_dedup_by_windows(
        first_batch + second_batch, 400
    )
    assert collect_rows(result_df) == collect_rows(
        find_repeats(corpus_df, batches=1, min_words=50)
    )
    with pytest.raises(ValueError, match="400 bytes or 50 words"):
        SuffixIndex(spark, str(tmp_path / "an index's folder"))


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents(spark, []), batches=2).collect() == []


def test_sample_corpus_repeats_match_reference_sql(spark, sample_extract):
    expected = run_sql(sample_extract, REPEATED_PASSAGES_SQL)
    result_df = repeated_passages(spark, sample_extract)
    assert_same_result(collect_result(result_df.select(*expected[0])), expected)


def test_removes_repeated_50_word_passages_from_sample_corpus(spark, data_folder):
    texts = read_sample_column(f"{data_folder}/sf0.001", "documents", "text")
    expected = [
        (doc_id, cleaned_text, len(texts[doc_id].encode()) - len(cleaned_text.encode()))
        for doc_id, cleaned_text in reference_dedup_by_suffix_array(
            list(texts.items()), 400, 50
        )
    ]
    result_df = repeated_passages(spark, f"{data_folder}/sf0.001")
    assert collect_rows(result_df, "doc_id", "text", "n_passage_removed") == expected
