"""Tests for quality counts against Python and SQL references, and the classifier on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import fit_quality_model
from musterbook.llm.definitions import QUALITY_COUNTS_SQL
from musterbook.llm.queries import document_quality, read_corpus_table
from musterbook.llm.texts import TextBuffer
from musterbook.llm.training import collect_labelled_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_text,
)
from tests.support import assert_same_result, collect_result, run_sql


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def reference_probability(model, text):
    """Compute the calibrated probability by summing the regression weights one n-gram at a time."""
    text_buffer = TextBuffer.of([text])
    hashes = text_buffer.hashes(text_buffer.words()).tolist()
    word_symbols = [
        1 if current == previous else current
        for previous, current in zip([None, *hashes], hashes)
    ]
    margin = model.bias
    for symbols, orders, multiplier in [
        (word_symbols, (1, 2), 0x85EBCA6B),
        (text, (2, 3), 0x9E3779B1),
    ]:
        for ngram in (
            symbols[n : n + k] for k in orders for n in range(len(symbols) - k + 1)
        ):
            ngram_hash = 0
            for symbol in reversed([*map(ord, ngram)] if symbols is text else ngram):
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + symbol) * multiplier % 2**32
                )
            margin += float(model.weights[ngram_hash >> 14]) / (len(symbols) + 10)
    return 1 / (
        1 + np.exp(-model.calibration.slope * margin - model.calibration.intercept)
    )


def assess_documents(model, docs_df):
    return [
        assessment for (assessment,) in docs_df.select(model.assess("text")).collect()
    ]


@pytest.fixture(scope="module")
def model_of_even_ids(spark, sample_extract):
    labels_df = read_corpus_table(spark, sample_extract, "labels").filter(
        "doc_id % 2 = 0"
    )
    return fit_quality_model(
        read_corpus_table(spark, sample_extract, "documents"), labels_df
    )


def test_falls_back_to_heuristic_rules_without_labels(spark):
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text,
        threshold_text.replace(" 7 ", " "),
    ]
    texts += [
        generate_text(1, 9),
        generate_text(1, 10),
        "#a* <b>|&",
        generate_text(2, 90_000) + "\n" + generate_text(2, 30),
    ]
    docs_df = make_documents(spark, [(None, text) for text in texts])
    assessments = assess_documents(
        fit_quality_model(docs_df, make_labels(spark, "quality", [])), docs_df
    )
    assert [row[:6] for row in assessments] == [
        reference_counts(text or "") for text in texts
    ]
    assert all(row.kept != row.base_failed for row in assessments)


def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_extract, model_of_even_ids
):
    held_out_df = read_corpus_table(spark, sample_extract, "labels").filter(
        "doc_id % 2 = 1"
    )
    docs_df = read_corpus_table(spark, sample_extract, "documents").join(
        held_out_df, "doc_id"
    )
    rows = docs_df.select(
        "quality", model_of_even_ids.assess("text")["probability"]
    ).collect()
    labels, probabilities = np.array(rows).T
    assert np.mean((probabilities >= 0.5) == labels) > 0.97
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_probability_is_independent_of_adjacent_rows(spark, model_of_even_ids):
    forward_results, reversed_results = (
        assess_documents(
            model_of_even_ids, make_documents(spark, enumerate(texts)).coalesce(1)
        )
        for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1])
    )
    assert forward_results == reversed_results[::-1]


def test_probability_matches_ngram_reference(spark, model_of_even_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200, "bb")]
    assessments = assess_documents(
        model_of_even_ids, make_documents(spark, enumerate(texts))
    )
    expected = [reference_probability(model_of_even_ids, text or "") for text in texts]
    assert [row.probability for row in assessments] == pytest.approx(expected, abs=1e-9)


def test_duplicate_texts_get_majority_label_and_ties_are_positive(spark):
    docs_df = make_documents(
        spark, enumerate(["tied", "tied", "outvoted", "outvoted", "outvoted"])
    )
    labels_df = make_labels(spark, "quality", enumerate([0, 1, 0, 0, 1]))
    texts, targets = collect_labelled_sample(docs_df, labels_df, "quality", 10, 1000)
    assert dict(zip(texts.to_pylist(), targets)) == {b"tied": 1, b"outvoted": 0}


@pytest.mark.parametrize("marks", [[(0, 0)], [(0, 0), (1, 1)]])
def test_classifier_rejects_nothing_with_too_few_labels(spark, marks):
    docs_df = make_documents(spark, [(n, generate_text(n, 40)) for n in range(4)])
    model = fit_quality_model(docs_df, make_labels(spark, "quality", marks))
    assert [row[-2:] for row in assess_documents(model, docs_df)] == [(True, 0.5)] * 4


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        assess_documents(
            fit_quality_model(docs_df, make_labels(spark, "quality", [(1, 1)])), docs_df
        )
        == []
    )


def test_sample_corpus_counts_match_reference_sql(spark, sample_extract):
    expected = run_sql(sample_extract, QUALITY_COUNTS_SQL)
    assert_same_result(
        collect_result(document_quality(spark, sample_extract)[expected[0]]), expected
    )
