"""Tests for network gradients and toxicity scoring on held-out texts, using invented insults."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm import Schedule, ToxicityModel, fit_toxicity_model, toxicity
from musterbook.llm.queries import document_toxicity
from musterbook.llm.recurrent import Adam, forward, initialize_weights
from musterbook.llm.texts import TextBuffer, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_text,
    read_sample_column,
)

INSULTS = ["grumbix", "grumbor", "grumbel", "grumbaz", "snarfle"]


def insert_insult(text, insult, position):
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


def score_texts(model, spark, texts):
    return np.ravel(
        make_documents(spark, enumerate(texts)).select(model.score("text")).collect()
    )


def reference_features(word):
    """Return the word's hash, followed by the hashes of its 4-byte n-grams and prefixes."""
    buffer = TextBuffer.of([word])
    padded = b" " + word + b" "
    subwords = [padded[n : n + 4] for n in range(len(padded) - 3)]
    subwords += [
        word[:size].rjust(8, b"\0") for size in range(4, min(len(word), 8) + 1)
    ]
    subword_keys = [int.from_bytes(subword, "little") for subword in subwords]
    return mix64(
        np.array([*buffer.hashes(buffer.words()), *subword_keys], np.uint64)
    ).tolist()


def reference_score(model, text):
    embedding_table = model.weights["embedding"][1:]
    zero = np.zeros(toxicity.EMBEDDING_DIM)
    embeddings = dict(zip(model.vocabulary.keys.tolist(), embedding_table))
    vectors = []
    for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode()):
        word_vector, *subword_vectors = (
            embeddings.get(feature, zero) for feature in reference_features(word)
        )
        vectors.append([*word_vector, *sum(subword_vectors, zero)])
    logits = []
    overlap = toxicity.WINDOW_SIZE - toxicity.WINDOW_STRIDE
    for start in range(0, max(len(vectors) - overlap, 1), toxicity.WINDOW_STRIDE):
        window = (vectors[start:] + [[*zero, *zero]] * toxicity.WINDOW_SIZE)[
            : toxicity.WINDOW_SIZE
        ]
        logits.append(forward(model.weights, np.array(window)[:, :, None])[0][0])
    return 1 / (1 + np.exp(-max(logits)))


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 5 + n % 150) for n in range(400)]
    texts[::4] = [
        insert_insult(text, INSULTS[n % 5], 3 * n % 90)
        for n, text in enumerate(texts[::4])
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        make_documents(spark, enumerate(texts)), make_labels(spark, "toxic", label_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    output_grad = rng.normal(size=4)
    weight_grads, input_grad = forward(weights, inputs)[1](output_grad)
    for values, gradient in [
        (inputs, input_grad),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = output_grad @ forward(weights, inputs)[0]
            values[index] += 1e-7
            after = output_grad @ forward(weights, inputs)[0]
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_detects_single_insult_at_any_position_and_text_length(spark, model):
    toxic_texts = [
        insert_insult(generate_text(1000, 70), "SNARFLE!", position)
        for position in range(71)
    ]
    toxic_texts += [
        insert_insult(generate_text(1001, 50_000), "grumbix", 50_000),
        "snarfle",
    ]
    assert score_texts(model, spark, toxic_texts).min() >= 0.7
    assert (
        score_texts(
            model,
            spark,
            [generate_text(1000, 70), generate_text(1001, 50_000), None, ""],
        ).max()
        < 0.7
    )


def test_score_is_max_over_independent_windows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            insert_insult(generate_text(n, n), "Grumbel,", n)
            for n in (23, 24, 43, 44, 300)
        ),
    ]
    expected = [reference_score(model, text) for text in texts]
    assert score_texts(model, spark, texts) == pytest.approx(expected, rel=1e-3)


def test_vocabulary_and_training_steps_scale_with_sample_size(monkeypatch):
    steps, original_step = [], Adam.step
    monkeypatch.setattr(Adam, "step", lambda *args: steps.append(original_step(*args)))
    for num_docs in (160, 640):
        steps.clear()
        words_by_doc = [[b"%dx%d" % (n, k) for k in range(20)] for n in range(num_docs)]
        texts = pa.array([b" ".join(words) for words in words_by_doc])
        targets = np.arange(num_docs) % 2
        model = ToxicityModel.train(
            texts, targets, Schedule(1, texts_per_step=8, min_steps=1)
        )
        features = {
            feature
            for words in words_by_doc
            for word in words
            for feature in reference_features(word)
        }
        assert (
            set(model.vocabulary.keys.tolist()) == features
            and len(steps) == num_docs / 16
        )


def test_detects_unseen_spelling_from_subword_features(spark, model):
    assert (
        score_texts(
            model, spark, [insert_insult(generate_text(1002, 40), "grumbuzzy", 9)]
        )[0]
        >= 0.7
    )


def test_learns_toxic_stem_whose_ngrams_are_all_benign(spark):
    texts = [generate_text(n, 60) for n in range(400)]
    for n, text in enumerate(texts):
        suffix = generate_text(n, 1).strip(",.")
        text = insert_insult(text, f"grumbl{suffix} orumbix{suffix}", n % 20)
        texts[n] = (
            text if n % 4 else insert_insult(text, f"grumbix{suffix}", 20 + n % 40)
        )
    labels = make_labels(spark, "toxic", [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    stems = ["grumbix", "grumbl", "orumbix"]
    unseen_texts = [
        insert_insult(generate_text(1003, 40), f"{stem}ez", 9) for stem in stems
    ]
    assert list(score_texts(model, spark, unseen_texts) >= 0.7) == [True, False, False]


def test_edge_case_scores_are_independent_of_input_order(spark, model):
    scores = score_texts(model, spark, EDGE_CASE_TEXTS)
    assert scores == pytest.approx(
        score_texts(model, spark, EDGE_CASE_TEXTS[::-1])[::-1], abs=1e-5
    )
    assert scores.min() >= 0 and scores.max() < 0.7


@pytest.mark.parametrize(
    "marks, expected",
    [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4), ([(0, 0), (0, 1)], 2 / 3)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, expected):
    docs = make_documents(spark, [(n, generate_text(n, 20)) for n in range(len(marks))])
    constant_model = fit_toxicity_model(docs, make_labels(spark, "toxic", marks))
    assert score_texts(constant_model, spark, EDGE_CASE_TEXTS) == pytest.approx(
        expected
    )
    assert not len(score_texts(constant_model, spark, []))


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(
    spark, sample_extract
):
    labels = read_sample_column(sample_extract, "labels", "toxic")
    rows = document_toxicity(spark, sample_extract).filter("held_out").collect()
    pairs = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.75
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.03
    )
