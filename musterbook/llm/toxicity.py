"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

A word's input vector concatenates its own embedding with the sum of its subword embeddings:
character n-grams and stems, which generalize to unseen inflections. A text's score is the maximum
over its windows, so a single slur isn't diluted in a long text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from musterbook.llm.perfect_hash import PerfectHash
from musterbook.llm.recurrent import Adam, Weights, forward, initialize_weights
from musterbook.llm.texts import (
    TextBuffer,
    factorize,
    map_texts,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    sum_per_item,
)
from musterbook.llm.training import collect_labelled_sample, sigmoid

WINDOW_SIZE = 24
WINDOW_STRIDE = 20
EMBEDDING_DIM = 8
HIDDEN_DIM = 12
# Minimum and maximum stem length in bytes. Every word prefix in this range is used as a stem.
STEM_BYTES = (4, 8)

_WINDOWS_PER_PASS = 512
_WORDS_PER_PASS = 4096
_WORD_DROPOUT = 0.25
# Loss weights for the top windows of toxic texts, those of clean texts, and random clean windows.
_LOSS_WEIGHTS = np.float32([0.5, 0.25, 0.25])
# Learning rate multiplier for embeddings, and the document frequency at which it is halved for
# features with no evidence of toxicity. Rare features would otherwise memorize each text's label.
_EMBEDDING_LR_SCALE = 0.05
_HALF_LR_TEXT_COUNT = 500

# Treat ASCII punctuation as a word separator, like whitespace.
_NON_ALNUM_TO_SPACE = np.array(
    [c if c > 127 or chr(c).isalnum() else 0x20 for c in range(256)], np.uint8
)


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters. The step count grows with the sample size, with no upper limit.

    Each epoch covers every text at least once, with at most ``texts_per_step`` per label in a step,
    and repeats a small sample until it reaches ``min_steps``. Across all ``epochs``, every window
    of every clean text is also covered. To tolerate label noise, the lowest-scoring
    ``doubted_share`` of toxic texts is down-weighted to ``doubted_weight``.
    """

    epochs: int = 4
    texts_per_step: int = 32
    min_steps: int = 60
    doubted_share: float = 0.08
    doubted_weight: float = 0.05


@dataclass(frozen=True)
class _WordWindows:
    """Texts split into windows of word ids. Id 0 is padding; ``offsets`` groups windows by text.

    ``features`` holds the feature hashes of each word id: the whole word, its 4-byte n-grams
    (including the surrounding spaces) and its stems.
    """

    words: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    feature_offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> _WordWindows:
        lowercased = TextBuffer.of([string.lower() for string in texts.strings()])
        normalized = TextBuffer(
            np.append(np.uint8(0x20), _NON_ALNUM_TO_SPACE.take(lowercased.data)),
            lowercased.offsets + 1,
        )
        spans = normalized.words()
        hashes, ids = factorize(normalized.hashes(spans))
        span_indices = np.zeros(len(hashes), np.intp)
        span_indices[ids] = np.arange(len(ids))
        features, feature_counts = _extract_word_features(
            normalized, spans.starts[span_indices], spans.stops[span_indices], hashes
        )
        features = np.append(np.uint64(0), features)

        window_counts = (
            1
            + (np.maximum(np.diff(spans.offsets) - WINDOW_SIZE, 0) + WINDOW_STRIDE - 1)
            // WINDOW_STRIDE
        )
        window_starts = np.repeat(
            spans.offsets[:-1], window_counts
        ) + WINDOW_STRIDE * ranges(0, window_counts)
        positions = window_starts[:, None] + np.arange(WINDOW_SIZE)
        positions[positions >= np.repeat(spans.offsets[1:], window_counts)[:, None]] = (
            len(ids)
        )
        words = np.append(ids + 1, 0).astype(np.int32)[positions]
        return cls(
            words,
            counts_to_offsets(window_counts),
            features,
            counts_to_offsets(np.append(1, feature_counts)),
        )

    def features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features of the given word ids, with per-word offsets."""
        starts = self.feature_offsets[word_ids]
        counts = self.feature_offsets[word_ids + 1] - starts
        return self.features[ranges(starts, counts)], counts_to_offsets(counts)

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort([-scores, offsets_to_parent_indices(self.offsets)])[
            self.offsets[:-1]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and a feature-to-embedding-row mapping. Unseen features embed as zeros."""

    weights: Weights
    vocabulary: PerfectHash

    @classmethod
    def train(
        cls, texts: pa.Array, targets: np.ndarray, schedule: Schedule = Schedule()
    ) -> ToxicityModel:
        """Train deterministically on in-memory texts.

        This is multiple-instance learning: a label says that some window is toxic, but not which.
        Each epoch therefore trains on each text's top window, as scored after the previous epoch,
        and on random clean windows. The first epoch ranks windows by per-feature log odds ratios,
        which also initialize the embeddings. Every feature in the training texts gets an embedding.
        """
        rng = np.random.default_rng(0)
        weights = initialize_weights(2 * EMBEDDING_DIM, HIDDEN_DIM, rng)
        if len(set(targets)) < 2:
            weights["embedding"] = np.zeros((1, EMBEDDING_DIM), np.float32)
            weights["output_bias"] += np.log(
                (targets.sum() + 1) / ((1 - targets).sum() + 1)
            )
            return cls(weights, PerfectHash.build(np.zeros(0, np.uint64)))

        windows = _WordWindows.of(TextBuffer.of(texts))
        model = cls(weights, PerfectHash.build(windows.features[1:]))
        windows = model._with_rows(windows)
        weights["embedding"] = np.zeros(
            (len(model.vocabulary.keys) + 1, EMBEDDING_DIM), np.float32
        )
        doc_freqs = _count_document_frequencies(
            windows, targets, len(weights["embedding"])
        )
        weights["embedding"][:, 0] = log_odds = _log_odds_lower_bound(
            doc_freqs, targets
        )
        total_freqs = doc_freqs.sum(axis=0)
        lr_scales = _EMBEDDING_LR_SCALE * np.where(
            log_odds > 0, 1, total_freqs / (total_freqs + _HALF_LR_TEXT_COUNT)
        )
        steps = math.ceil(
            np.bincount(targets.astype(int)).max() / schedule.texts_per_step
        )
        steps = max(steps, schedule.min_steps)
        optimizer = Adam(
            weights,
            schedule.epochs * steps,
            0.01,
            slow={"embedding": lr_scales[:, None]},
        )

        def make_batches(indices: np.ndarray, num_batches: int) -> np.ndarray:
            batch_size = max(
                schedule.texts_per_step, math.ceil(len(indices) / num_batches)
            )
            return np.resize(rng.permutation(indices), (num_batches, batch_size))

        initial_scores = weights["embedding"][windows.features, 0]
        scores = sum_per_item(initial_scores, windows.feature_offsets, np.float32)[
            windows.words
        ].max(axis=1)
        clean_windows = np.flatnonzero(
            targets[offsets_to_parent_indices(windows.offsets)] == 0
        )
        clean_batches_by_epoch = np.split(
            make_batches(clean_windows, schedule.epochs * steps), schedule.epochs
        )
        for epoch, clean_batches in enumerate(clean_batches_by_epoch):
            scores = model._logits(windows) if epoch else scores
            top_windows = windows.best(scores)
            window_weights = np.ones(len(scores), np.float32)
            toxic_windows = top_windows[targets == 1]
            lowest_scoring = np.argsort(scores[toxic_windows])[
                : int(schedule.doubted_share * len(toxic_windows))
            ]
            window_weights[toxic_windows[lowest_scoring]] = schedule.doubted_weight
            for sub_batches in zip(
                make_batches(toxic_windows, steps),
                make_batches(top_windows[targets == 0], steps),
                clean_batches,
            ):
                batch = np.concatenate(sub_batches)
                sizes = [len(sub_batch) for sub_batch in sub_batches]
                batch_targets = np.repeat(np.float32([1, 0, 0]), sizes)
                sample_weights = (
                    np.repeat(_LOSS_WEIGHTS / np.float32(sizes), sizes)
                    * window_weights[batch]
                )
                word_ids = windows.words[batch]
                optimizer.step(
                    *model._gradient(
                        windows, word_ids, batch_targets, sample_weights, rng
                    )
                )
        return model

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity from 0 to 1, as the maximum over all of its windows.

        A null or empty text is scored as one window of padding. A text's score is independent of
        other rows, up to single-precision rounding.
        """

        def score_chunk(texts: TextBuffer) -> dict[str, np.ndarray]:
            windows = self._with_rows(_WordWindows.of(texts))
            logits = np.maximum.reduceat(self._logits(windows), windows.offsets[:-1])
            return {"score": sigmoid(logits.astype(np.float64))}

        return map_texts(text, score_chunk, "score double", chunk_bytes=2**20)["score"]

    def _with_rows(self, windows: _WordWindows) -> _WordWindows:
        """Return the windows with each feature hash replaced by its embedding row index."""
        return replace(windows, features=self.vocabulary.slots(windows.features) + 1)

    def _word_vectors(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its subword embeddings."""
        table, vectors = self.weights["embedding"], []
        for start in range(0, len(offsets) - 1, _WORDS_PER_PASS):
            chunk_offsets = offsets[start : start + _WORDS_PER_PASS + 1]
            embeddings = table.take(rows[chunk_offsets[0] : chunk_offsets[-1]], axis=0)
            word_embeddings = embeddings[chunk_offsets[:-1] - chunk_offsets[0]]
            subword_sums = (
                np.add.reduceat(embeddings, chunk_offsets[:-1] - chunk_offsets[0])
                - word_embeddings
            )
            vectors.append(np.hstack([word_embeddings, subword_sums]))
        return np.concatenate(vectors)

    def _logits(self, windows: _WordWindows) -> np.ndarray:
        vectors = self._word_vectors(windows.features, windows.feature_offsets)
        batches = np.split(
            windows.words, range(0, len(windows.words), _WINDOWS_PER_PASS)[1:]
        )
        return np.concatenate(
            [forward(self.weights, _embed_windows(vectors, ids))[0] for ids in batches]
        )

    def _gradient(
        self,
        windows: _WordWindows,
        word_ids: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[Weights, dict[str, np.ndarray]]:
        """Return the gradient of the weighted logistic loss and the embedding rows it covers.

        Word dropout zeroes some whole-word embeddings, leaving only their subword features.
        """
        unique_ids, local_ids = np.unique(word_ids, return_inverse=True)
        features, offsets = windows.features_of(unique_ids)
        dropout_mask = np.ones((len(unique_ids), 2 * EMBEDDING_DIM), np.float32)
        dropout_mask[rng.random(len(unique_ids)) < _WORD_DROPOUT, :EMBEDDING_DIM] = 0
        vectors = self._word_vectors(features, offsets) * dropout_mask
        logits, backward = forward(self.weights, _embed_windows(vectors, local_ids))
        gradient, input_grad = backward((sigmoid(logits) - targets) * sample_weights)

        token_grad = input_grad.transpose(2, 0, 1).reshape(-1, 2 * EMBEDDING_DIM)
        word_grad, subword_grad = np.hsplit(
            _sum_rows_by_group(token_grad, local_ids.ravel(), len(unique_ids))
            * dropout_mask,
            2,
        )
        feature_grad = subword_grad[offsets_to_parent_indices(offsets)]
        feature_grad[offsets[:-1]] = word_grad
        rows, group_ids = factorize(features)
        gradient["embedding"] = _sum_rows_by_group(feature_grad, group_ids, len(rows))[
            rows > 0
        ]
        return gradient, {"embedding": rows[rows > 0]}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 10_000_000,
    schedule: Schedule = Schedule(),
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts totalling at most ``max_bytes``; 1 means toxic.

    Each class gets half of both limits. Conflicting labels for a text are resolved by majority
    vote, with ties going to 1. If either class is missing, as with empty inputs, every text gets
    the same score: the smoothed fraction of toxic texts. Other columns are ignored.
    """
    texts, targets = collect_labelled_sample(
        docs, labels, label_col, max_rows, max_bytes, balanced=True
    )
    return ToxicityModel.train(texts, targets, schedule)


def _extract_word_features(
    texts: TextBuffer, starts: np.ndarray, stops: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the words at the given spans and each word's feature count."""
    blocks, sizes = texts.octets(), stops - starts
    min_stem_bytes, max_stem_bytes = STEM_BYTES
    stem_counts = np.maximum(np.minimum(sizes, max_stem_bytes) - min_stem_bytes + 1, 0)
    offsets = counts_to_offsets(sizes + stem_counts)
    features = np.empty(offsets[-1], np.uint64)
    features[offsets[:-1]] = hashes
    ngrams = blocks[ranges(starts - 1, sizes - 1)] & 0xFFFFFFFF
    features[ranges(offsets[:-1] + 1, sizes - 1)] = ngrams
    unused_bits = (64 - 8 * ranges(min_stem_bytes, stem_counts)).astype(np.uint64)
    stems = np.repeat(blocks[starts], stem_counts) << unused_bits
    features[ranges(offsets[:-1] + sizes, stem_counts)] = stems
    return mix64(features), sizes + stem_counts


def _embed_windows(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Look up each window's word vectors, in the network's (time, feature, batch) layout."""
    return vectors.take(word_ids.T, axis=0).transpose(0, 2, 1)


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T],
        1,
        dtype=np.float32,
    )


def _count_document_frequencies(
    windows: _WordWindows, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Count the texts that contain each feature, per class."""
    doc_freqs = np.zeros((2, num_features), np.float32)
    for text_index, target in enumerate(targets.astype(int)):
        ids = np.unique(
            windows.words[windows.offsets[text_index] : windows.offsets[text_index + 1]]
        )
        doc_freqs[target, windows.features_of(ids[ids > 0])[0]] += 1
    return doc_freqs


def _log_odds_lower_bound(doc_freqs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each feature's toxic-to-clean log odds ratio minus two standard errors.

    Negative bounds and features that occur in only one text are set to zero.
    """
    class_counts = np.bincount(targets.astype(int)).astype(np.float32)
    contingency = 0.5 + np.stack([doc_freqs, class_counts[:, None] - doc_freqs])
    log_odds = np.log(contingency[0] / contingency[1])
    lower_bound = (
        log_odds[1] - log_odds[0] - 2 * np.sqrt((1 / contingency).sum(axis=(0, 1)))
    )
    return np.maximum(lower_bound, 0) * (doc_freqs.sum(axis=0) > 1)
