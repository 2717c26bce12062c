"""Test Kneser-Ney smoothing and language identification on held-out and unknown-language text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import fit_language_identifier
from musterbook.llm.language import CharacterModel, compute_ngram_probabilities
from musterbook.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    read_sample_column,
)

TRAINING_ROWS = [
    (n, generate_text(n, 80, language), language)
    for language in SYLLABLES
    for n in range(60)
]
UNKNOWN_LANGUAGE_TEXTS = [
    "The quick brown fox jumps over the lazy dog and runs away.",
    "日本語の文章です" * 5,
    "Η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο.",
]


def pack_ngrams(ngrams):
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams], np.uint64
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def reference_ngrams(text):
    padded_text = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded_text[n : n + 4] for n in range(len(padded_text) - 3)]


def identify_texts(identifier, spark, texts):
    predictions_df = (
        make_documents(spark, enumerate(texts))
        .coalesce(1)
        .select(identifier.identify("text"))
    )
    return [prediction for (prediction,) in predictions_df.collect()]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, generate_text(0, 50, "bb"), None),
    ]
    return fit_language_identifier(make_documents(spark, TRAINING_ROWS + invalid_rows))


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(0, 200)
    counts = Counter(text[n : n + 4] for n in range(len(text) - 3))
    model = CharacterModel.estimate(pack_ngrams(counts), np.array([*counts.values()]))
    query_ngrams = [*list(counts)[:30], "kalx", "xxka", "xalo", "xxxx"]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert compute_ngram_probabilities([model], pack_ngrams(query_ngrams))[
        0
    ] == pytest.approx(expected, rel=1e-5)
    for context in ("kal", "xxx"):
        continuations = pack_ngrams([context + "\0"]) + np.arange(
            2**16, dtype=np.uint64
        )
        assert compute_ngram_probabilities(
            [model], continuations
        ).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_language_of_unseen_texts(spark, identifier):
    cases = [
        (generate_text(100, num_words, lang).upper(), lang)
        for lang in SYLLABLES
        for num_words in (5, 60_000)
    ]
    predictions = identify_texts(identifier, spark, [text for text, _ in cases])
    assert [prediction.lang_pred for prediction in predictions] == [
        lang for _, lang in cases
    ]
    assert not any(prediction.rejected for prediction in predictions)


def test_rejects_unknown_languages(spark, identifier):
    for prediction in identify_texts(identifier, spark, UNKNOWN_LANGUAGE_TEXTS):
        assert prediction.rejected and prediction.lang_pred in SYLLABLES


def test_mix_of_known_languages_scores_low_but_is_not_rejected(spark, identifier):
    (prediction,) = identify_texts(
        identifier, spark, [f"{generate_text(100, 110)} {generate_text(100, 90, 'cc')}"]
    )
    assert (
        prediction.lang_pred == "aa"
        and prediction.score < 0.9
        and not prediction.rejected
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identify_texts(identifier, spark, EDGE_CASE_TEXTS)
    assert predictions == identify_texts(identifier, spark, EDGE_CASE_TEXTS[::-1])[::-1]
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        assert (prediction.lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= prediction.score <= 1
    assert identify_texts(identifier, spark, [None]) == [("und", 0.0, True, None)]


def test_predicts_language_with_lowest_reference_cross_entropy(spark, identifier):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS:
        counts[lang].update(reference_ngrams(text))
    texts = [
        *(generate_text(100, 3, lang) for lang in SYLLABLES),
        "Kalo zuÖl 12 да!",
        "xy",
    ]
    for text, prediction in zip(texts, identify_texts(identifier, spark, texts)):
        cross_entropy, lang = min(
            (
                -np.mean(
                    np.log2(
                        [
                            reference_probability(lang_counts, ngram)
                            for ngram in reference_ngrams(text)
                        ]
                    )
                ),
                lang,
            )
            for lang, lang_counts in counts.items()
        )
        assert (prediction.lang_pred, prediction.cross_entropy) == (
            lang,
            pytest.approx(cross_entropy, rel=1e-5),
        )


def test_single_document_language_does_not_accept_unknown_languages(spark):
    sentence = "Il gatto dorme sulla sedia vicino alla finestra."
    identifier = fit_language_identifier(
        make_documents(spark, [*TRAINING_ROWS, (0, sentence, "it")])
    )
    italian_prediction, *unknown_predictions = identify_texts(
        identifier, spark, [sentence, *UNKNOWN_LANGUAGE_TEXTS]
    )
    assert (italian_prediction.lang_pred, italian_prediction.rejected) == ("it", False)
    assert all(prediction.rejected for prediction in unknown_predictions[1:])


def test_training_limits_apply_to_texts_and_preserve_rare_language(spark):
    rare_text = generate_text(0, 80, "bb")
    rows = [
        *((n, generate_text(n, 80), "aa") for n in range(500)),
        *[(0, rare_text, "bb")] * 2,
    ]
    sampled_identifier = fit_language_identifier(
        make_documents(spark, rows), max_rows=20, max_bytes=5000
    )
    assert len(sampled_identifier.models["bb"].shares[-1].hashes) == len(
        set(reference_ngrams(rare_text))
    )
    predictions = identify_texts(
        sampled_identifier,
        spark,
        [generate_text(100, 30, lang) for lang in ("aa", "bb")],
    )
    assert [prediction.lang_pred for prediction in predictions] == ["aa", "bb"]


def test_breaks_language_ties_alphabetically(spark):
    tied_identifier = fit_language_identifier(
        make_documents(
            spark, [(0, generate_text(0, 80), lang) for lang in ("zz", "aa")]
        )
    )
    assert (
        identify_texts(tied_identifier, spark, [generate_text(1, 20)])[0].lang_pred
        == "aa"
    )


@pytest.mark.parametrize("rows, expected", [([], "und"), (TRAINING_ROWS[:1], "aa")])
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    (prediction,) = identify_texts(
        fit_language_identifier(make_documents(spark, rows)),
        spark,
        [generate_text(5, 20)],
    )
    assert (prediction.lang_pred, prediction.rejected) == (expected, False)


def test_identifies_held_out_sample_documents(spark, sample_extract):
    labels = read_sample_column(sample_extract, "documents", "lang")
    rows = document_languages(spark, sample_extract).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
