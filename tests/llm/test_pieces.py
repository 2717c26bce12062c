"""Tests for SentencePiece encoding and decoding: library parity, brute force and round trips."""

from __future__ import annotations

import os
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from musterbook.llm import PieceModel
from musterbook.llm.queries import PIECE_MODEL, encoded_documents
from musterbook.llm.texts import to_code_points
from musterbook.llm.viterbi import Viterbi
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, read_sample_column, table

VOCABULARIES = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-6, -1).map(float), max_size=25
).map(lambda multi_char_scores: dict.fromkeys("abc", -3.0) | multi_char_scores)
WORDS = st.lists(st.text("aabbc?", min_size=1, max_size=9), min_size=1, max_size=8)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel.load(path)


def split(vocabulary, words, byte_pair):
    pieces = [*vocabulary, "?"]
    return [
        pieces[n]
        for n in Viterbi(vocabulary, byte_pair).split(*to_code_points(words))
        if n >= 0
    ]


def reference_greedy_merge(vocabulary, word):
    symbols = list(word)
    while candidates := [
        n for n, (a, b) in enumerate(pairwise(symbols)) if a + b in vocabulary
    ]:
        best = max(candidates, key=lambda n: vocabulary[symbols[n] + symbols[n + 1]])
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return symbols


def reference_best_score(scores, word):
    prefix_lengths = [n for n in range(1, len(word) + 1) if word[:n] in scores]
    return max(
        (
            scores[word[:n]] + reference_best_score(scores, word[n:])
            for n in prefix_lengths
        ),
        default=0,
    )


@settings(deadline=None, max_examples=200)
@given(VOCABULARIES, WORDS)
def test_bpe_segmentation_matches_greedy_merge(vocabulary, words):
    expected = [
        piece for word in words for piece in reference_greedy_merge(vocabulary, word)
    ]
    assert split(vocabulary, words, byte_pair=True) == expected


@settings(deadline=None)
@given(VOCABULARIES, WORDS)
def test_unigram_segmentation_maximizes_score(vocabulary, words):
    scores = vocabulary | {"?": min(vocabulary.values()) - 10}
    pieces = split(vocabulary, words, byte_pair=False)
    assert "".join(pieces) == "".join(words)
    assert sum(map(scores.get, pieces)) == sum(
        reference_best_score(scores, word) for word in words
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, path, model):
    processor = SentencePieceProcessor(model_file=path)
    rng = Random(0)
    random_texts = [
        processor.decode(rng.choices(range(259, 32000), k=300)) for _ in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, " " * 70 + "a" + " " * 19]
    texts += ["<s> <0x41> f();\r\n", "é.日本" * 50_000]
    encoded_df = make_documents(spark, enumerate(texts)).select(
        "text", model.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("back", model.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (processor.encode(text or ""), text or "")


def test_decoding_edge_case_ids_matches_sentencepiece(spark, path, model):
    processor = SentencePieceProcessor(model_file=path)
    id_lists = [
        [],
        [1, 22557, 2],
        [0, 22557],
        [3 + 0xE6, 22557],
        [3 + 0x20, 22557],
        [259],
    ]
    ids_df = table(
        spark, zip([*id_lists, None, [None, -5, 32000]]), ids=pa.list_(pa.int32())
    )
    decoded = [text for (text,) in ids_df.select(model.decode("ids")).collect()]
    assert decoded == [processor.decode(ids) for ids in [*id_lists, [], [0, 0, 0]]]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        make_documents(spark, []).select(model.decode(model.encode("text"))).collect()
        == []
    )


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_extract, path):
    texts = read_sample_column(sample_extract, "documents", "text")
    expected = SentencePieceProcessor(model_file=path).encode(list(texts.values()))
    rows = encoded_documents(spark, sample_extract).collect()
    assert {row.doc_id: row.ids for row in rows} == dict(zip(texts, expected))
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
