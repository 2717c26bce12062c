"""Tests for repeated word sequences against brute-force window counts."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from musterbook.llm import find_repeated_words, passages, remove_repeated_words
from musterbook.llm.definitions import REPEATED_WORD_WINDOWS_SQL
from musterbook.llm.queries import repeated_word_windows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    sort_rows,
    collect_rows,
    run_sql,
    settings,
)


def reference_dedup_by_windows(rows, window_size):
    words_by_doc = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows
    ]
    windows_by_doc = [
        [words[n : n + window_size] for n in range(len(words) - window_size + 1)]
        for words in words_by_doc
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, words_by_doc, windows_by_doc):
        removal_mask = bytearray(len(words))
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append((doc_id, len(words), spans, cleaned_text))
    return sort_rows(results)


def test_spans_match_brute_force(spark):
    words = generate_text(0, 400).split()
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b " * 35,
        "c " * 36,
        long_text,
        long_text[-999:],
        f"{generate_text(2, 40, 'cc')} " * 2,
    ]
    for start, size in ((0, 34), (100, 35), (200, 36)):
        shared_words = words[start : start + size]
        texts += [
            " ".join(["one", *shared_words]),
            "\t\n".join(["", "other", *shared_words, ""]),
        ]
    texts += [
        " ".join(words[300:320]),
        " ".join(words[320:340]),
        " ".join(words[300:340]),
    ]
    texts += [
        generate_text(6, 50),
        generate_text(6, 50).upper(),
        generate_text(6, 50).replace(" ", " "),
    ]
    texts += [
        f"{generate_text(n, 30)} {generate_text(3, 40)} {generate_text(n, 9, 'bb')}"
        for n in range(10, 70)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 40)),
        (0, generate_text(4, 99)),
        *[(1, generate_text(5, 99))] * 2,
    ]
    assert collect_rows(
        find_repeated_words(make_documents(spark, rows))
    ) == reference_dedup_by_windows(rows, 35)


@pytest.mark.parametrize("window", [1, 7, 12])
def test_dense_repeats_are_exact_when_seeds_are_split(spark, monkeypatch, window):
    rng = Random(window)
    words = {1: [str(n) for n in [0] * 900 + list(range(3000))], 7: "abc", 12: "ab"}[
        window
    ]
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(150)))) for n in range(50)]
    monkeypatch.setattr(passages, "SHARD_BYTES", 1000)
    monkeypatch.setattr(passages, "SEED_BYTES", 300)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = collect_rows(find_repeated_words(make_documents(spark, rows), window))
    assert actual == reference_dedup_by_windows(rows, window)


def test_removes_all_text_from_heavily_duplicated_row(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(passages, "SEED_BYTES", 5_000)
    rows = [(n, generate_text(n, 60)) for n in range(400)] + [
        (0, generate_text(0, 60))
    ] * 200
    assert collect_rows(
        find_repeated_words(make_documents(spark, rows))
    ) == reference_dedup_by_windows(rows, 35)


def test_removal_preserves_whitespace_and_other_columns(spark):
    footer = generate_text(1, 40, "cc")
    notice = generate_text(2, 35, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        footer,
        f"Title\n\n  {footer}\n\tend\n",
        f"{notice}\n{footer} x {notice}",
    ]
    texts += [footer.replace(" ", "\r\n"), f"{generate_text(3, 200_000)}\n{notice}"]
    rows = [*enumerate(texts), (None, f" {notice} "), *[(-1, generate_text(4, 50))] * 2]
    expected = []
    for doc_id, _, spans, _ in reference_dedup_by_windows(rows, 35):
        text = dict(rows)[doc_id]
        word_matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        for start, stop in reversed(spans):
            text = (
                text[: word_matches[start].start()]
                + text[word_matches[stop - 1].end() :]
            )
        expected.append((doc_id, text))
    assert "Title\n\n  \n\tend\n" in dict(expected).values()
    cleaned_df = remove_repeated_words(make_documents(spark, rows))
    assert collect_result(cleaned_df) == collect_result(make_documents(spark, expected))


@pytest.mark.parametrize("operator", [find_repeated_words, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        find_repeated_words(make_documents(spark, []), 0)


def test_sample_corpus_repeats_match_reference_sql(spark, sample_extract):
    expected = run_sql(sample_extract, REPEATED_WORD_WINDOWS_SQL)
    assert_same_result(
        collect_result(repeated_word_windows(spark, sample_extract)), expected
    )
