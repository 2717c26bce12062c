"""Test the source divergence audit against a brute-force Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from musterbook.llm import Smoothing, divergence, source_divergence
from musterbook.llm.definitions import DIVERGING_SOURCES_SQL
from musterbook.llm.queries import diverging_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    sort_rows,
    collect_rows,
    run_sql,
    settings,
)

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def make_corpus(spark, rows):
    column_types = dict.fromkeys(
        ["lang", "source", "text", "term", "documents"], pa.string()
    )
    return with_clashing_columns(table(spark, rows, **column_types))


def reference_divergence(rows, min_documents, top_k, scale=10**9):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = Counter()
    results = []
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = TERM_PATTERN.findall(text.encode().lower())
        counts[lang][source].update(terms)
        doc_freqs.update((lang, term) for term in set(terms))

    def compute_smoothed_shares(term_counts, vocab):
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + scale * (term_counts[term] + 5) // total for term in vocab}

    for lang, source_counts in counts.items():
        vocab = [
            term
            for (term_lang, term), n in doc_freqs.items()
            if term_lang == lang and n >= min_documents
        ]
        q = compute_smoothed_shares(sum(source_counts.values(), Counter()), vocab)
        source_shares = {
            source: compute_smoothed_shares(term_counts, vocab)
            for source, term_counts in source_counts.items()
        }
        for source, p in source_shares.items():
            other_sources = (
                (name.encode(), shares)
                for name, shares in source_shares.items()
                if name != source
            )
            pairs = [
                (-sum(abs(p[t] - shares[t]) for t in vocab), name)
                for name, shares in other_sources
            ]
            terms = [
                (q[t] - p[t], t)
                for t in vocab
                if source_counts[source][t] and p[t] > q[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_k]),
            ):
                for rank, (value, item) in enumerate(items, 1):
                    results.append((lang, source, part, item.decode(), -value, rank))
    return sort_rows(results)


def test_divergence_matches_reference_on_edge_cases(spark):
    rows = [
        (*group, text)
        for text in EDGE_CASE_TEXTS
        for group in [(None, "x"), ("", None)]
    ]
    rows += [
        ("", "", "ｚ 𝒜 ｚ 𝒜 É é a_b[c]`d{e}@f"),
        (None, "ｚ", "ｚ 𝒜 É"),
        (None, "𝒜", "ｚ 𝒜 É"),
    ] * 2
    rows += [
        ("", "silent", None),
        ("mute", "a", "1 2"),
        ("mute", "b", "once"),
        ("alone", "a", "x"),
    ]
    rows += [
        ("aa", "long", generate_text(0, 800_000)),
        ("aa", "short", generate_text(1, 300)),
    ]
    actual_df = source_divergence(make_corpus(spark, rows), min_documents=2)
    assert actual_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert collect_rows(actual_df) == reference_divergence(rows, 2, 50)


@pytest.mark.parametrize("scale", [10**9, 3000])
def test_divergence_matches_reference_with_small_tiles_and_partitions(
    spark, monkeypatch, scale
):
    rows = [
        ("aa", f"s{n % 14 if n % 3 else 0}", generate_text(n, 40)) for n in range(150)
    ]
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 4)
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 60)
    monkeypatch.setattr(divergence, "_SKYBAND_ROWS", 200)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual_df = source_divergence(
            make_corpus(spark, rows), 3, 4, Smoothing(scale=scale)
        )
    assert collect_rows(actual_df) == reference_divergence(rows, 3, 4, scale)


def test_skyband_keeps_rows_with_fewer_than_k_dominators(spark):
    randrange = Random(0).randrange
    rows = [("", "", b"%04d" % n, randrange(30), randrange(400)) for n in range(1500)]
    column_types = dict.fromkeys(["lang", "source"], pa.string()) | {
        "term": pa.binary()
    }
    df = table(
        spark, rows, **column_types, count=pa.int64(), lang_count=pa.int64()
    ).repartition(2)
    expected = [
        row
        for n, row in enumerate(rows)
        if sum(other[3] >= row[3] and other[4] <= row[4] for other in rows[:n]) < 5
    ]
    assert (
        collect_rows(divergence.compute_skyband(df, 5)) == expected
        and len(expected) < 150
    )


def test_shares_are_exact_when_intermediates_exceed_64_bits(spark):
    count, total = 3 * 10**17 + 1, 9 * 10**17
    share = Smoothing().share(f"{count}L", f"{total}L")
    actual = spark.range(7, 8).toDF("terms").select(share).first()[0]
    assert actual == 1 + 10**9 * (count + 5) // (total + 35)


def test_sources_without_text_have_zero_distance(spark):
    actual_df = source_divergence(
        make_corpus(spark, [("aa", "x", None), ("aa", "y", "")])
    )
    assert collect_rows(actual_df) == [
        ("aa", "x", "pair", "y", 0, 1),
        ("aa", "y", "pair", "x", 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(make_corpus(spark, [])).collect() == []


def test_divergence_matches_reference_sql_on_sample_corpus(spark, sample_extract):
    expected = run_sql(sample_extract, DIVERGING_SOURCES_SQL)
    assert_same_result(
        collect_result(diverging_sources(spark, sample_extract)), expected
    )
