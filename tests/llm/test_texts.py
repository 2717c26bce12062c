"""Tests for text array helpers, the word cache, sharding, training samples and calibration."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterbook.llm.rows import RangeShards, rebatch_by_size, build_row_key
from musterbook.llm.texts import TextBuffer, iter_text_chunks, counts_to_offsets
from musterbook.llm.training import Calibration, collect_labelled_sample, sigmoid
from musterbook.llm.word_cache import WordCache
from tests.llm.corpora import make_documents, make_labels, generate_text

TEXT_LISTS = st.lists(
    st.none() | st.text("aab\x00é \n\t", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_word_hashes_match_iff_words_are_equal(strings):
    texts = TextBuffer.of(strings)
    expected = [(string or "").encode().split() for string in strings]
    assert np.diff(texts.words().offsets).tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = texts.hashes(texts.words()).tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 50))
def test_chunking_keeps_every_text_intact(strings, chunk_size):
    chunks = iter_text_chunks(pa.array(strings, pa.binary()), chunk_size)
    assert [s for _, texts in chunks for s in texts.strings()] == [
        s or "" for s in strings
    ]


def test_word_cache_returns_correct_ids_when_full():
    def encode_as_bytes(words):
        return np.frombuffer(b"".join(words), np.uint8), counts_to_offsets(
            [len(w) for w in words]
        )

    cache = WordCache(encode_as_bytes, max_bytes=5000)
    for seed in range(20):
        texts = TextBuffer.of([generate_text(seed, 60), None])
        ids, offsets = cache.tokenize(texts, texts.words())
        assert bytes(ids.tolist()).decode() == generate_text(seed, 60).replace(" ", "")
        assert offsets.tolist() == [0, len(ids), len(ids)]


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": [None, *(generate_text(n, n % 9) for n in range(60))]})
    sizes = [
        [len(b) for b in rebatch_by_size(table.to_batches(n), "text", 150)]
        for n in (1, 7, 100)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 61 and len(sizes[0]) > 5
    )


def test_shards_are_sorted_deterministic_and_split_hot_keys(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, 7, id) doc_id", "string(id) text")
    df = df.select(*build_row_key())
    shards = RangeShards.plan(df, F.lit(1), shard_bytes=500)
    assert shards == RangeShards.plan(df.repartition(5), F.lit(1), shard_bytes=500)
    rows = shards.sort(df).collect()
    assert rows == sorted(rows) and all(a.shard <= b.shard for a, b in pairwise(rows))
    assert np.bincount([row.shard for row in rows]).max() < 1000


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [*((n, f"{n:010}") for n in range(200)), (0, f"{0:010}"), (200, None)]
    )
    label_rows = [(n, int(n % 10 == 0)) for n in range(201)]
    labels = make_labels(spark, "good", [*label_rows, (None, 1), (3, None)])
    texts, targets = collect_labelled_sample(
        docs, labels, "good", max_rows=50, max_bytes=10_000
    )
    assert len(set(texts)) == 50
    assert targets.tolist() == [int(text) % 10 == 0 for text in texts.to_pylist()]
    _, targets = collect_labelled_sample(
        docs, labels, "good", max_rows=50, max_bytes=200, balanced=True
    )
    assert sorted(targets) == [0] * 10 + [1] * 10


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(scores)) < sigmoid(1.5 * scores - 1)
    calibration = Calibration.fit(scores, outcomes.astype(float))
    assert np.abs(calibration(scores) - sigmoid(1.5 * scores - 1)).max() < 0.02
