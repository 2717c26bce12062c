"""Quality filtering with count-based heuristics and a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from musterbook.llm.texts import (
    Spans,
    TextBuffer,
    iter_text_chunks,
    to_code_points,
    map_texts,
    mix64,
    flag_duplicates,
    counts_to_offsets,
    offsets_to_parent_indices,
    compute_rolling_hashes,
    sum_per_item,
)
from musterbook.llm.training import (
    Calibration,
    collect_labelled_sample,
    log_loss,
    minimize_lbfgs,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
BUCKET_BITS = 18

# Sentinel bucket for n-grams that cross the end of their text; its weight is always zero.
_NULL_BUCKET = 2**BUCKET_BITS
# Smoothing term added to each text's n-gram count, so very short texts can't get extreme scores.
_LENGTH_PRIOR = 10
_CALIBRATION_FOLDS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the relative frequencies of hashed word and character n-grams."""

    weights: np.ndarray
    bias: float
    calibration: Calibration

    def assess(
        self, text: Column | str, thresholds: QualityThresholds = QualityThresholds()
    ) -> Column:
        """Return a struct of quality metrics and filter results for each text.

        Null is treated as empty and fails. Words are delimited by ASCII whitespace. The fields are:

        - ``n_words`` and ``word_chars``: the number of words and of code points in them;
        - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: the number of words covered by a 5-gram that repeats within the text;
        - ``base_failed``: the text has too few words or too many repeated words;
        - ``kept``: not ``base_failed``, and the ``probability`` of high quality meets the threshold.

        Texts are scored independently and never truncated, so duplicate rows get the same result.
        Other columns are unchanged, and an empty DataFrame stays empty.
        """

        def assess_batch(texts: TextBuffer) -> dict[str, np.ndarray]:
            words = texts.words()
            hashes = texts.hashes(words)
            counts = _compute_quality_counts(texts, words, hashes)
            failed = (counts["n_words"] < thresholds.min_words) | (
                100 * counts["n_repeat_words"]
                > thresholds.max_repeat_percent * counts["n_words"]
            )
            margins = self.bias + sum(
                sum_per_item(self.weights.take(buckets), offsets, np.float64)
                * _compute_occurrence_weights(offsets)
                for buckets, offsets in _hash_ngrams_to_buckets(texts, words, hashes)
            )
            probability = self.calibration(margins)
            passed = ~failed & (probability >= thresholds.min_probability)
            return {
                **counts,
                "base_failed": failed,
                "kept": passed,
                "probability": probability,
            }

        return map_texts(text, assess_batch, _QUALITY_SCHEMA)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 8_000_000,
    l2_penalty: float = 1e-6,
) -> QualityModel:
    """Train on a labelled sample capped at ``max_rows`` and ``max_bytes``; 1 means high quality.

    One logistic regression is fitted per cross-validation fold. The out-of-fold margins calibrate
    the probability, and the final model averages the coefficients. If a class is missing or the
    margins are no better than chance, every text gets probability 0.5 and only the heuristics
    filter. A text with multiple labels gets the majority label, or 1 on a tie.
    """
    texts, targets = collect_labelled_sample(
        docs, labels, label_col, max_rows, max_bytes
    )
    fallback_model = QualityModel(
        np.zeros(_NULL_BUCKET + 1, np.float32), 0.0, Calibration(0.0, 0.0)
    )
    if len(set(targets)) < 2:
        return fallback_model
    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % _CALIBRATION_FOLDS
    fold_batches = [
        (fold, _TrainingBatch.of(chunk, targets[fold_ids == fold][rows]))
        for fold in np.unique(fold_ids)
        for rows, chunk in iter_text_chunks(texts.filter(fold_ids == fold))
    ]
    fold_params = [
        _fit_logistic_regression(
            [batch for fold, batch in fold_batches if fold != held_out], l2_penalty
        )
        for held_out in np.unique(fold_ids)
    ]
    calibration = Calibration.fit(
        np.concatenate(
            [batch.margins(fold_params[fold]) for fold, batch in fold_batches]
        ),
        np.concatenate([batch.targets for _, batch in fold_batches]),
    )
    if calibration.slope <= 0:
        return fallback_model
    avg_params = np.mean(fold_params, axis=0)
    return QualityModel(
        np.append(avg_params[:-1], 0).astype(np.float32), avg_params[-1], calibration
    )


def _compute_quality_counts(
    texts: TextBuffer, words: Spans, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    continuation_bytes = count_matching_bytes(texts.data & 0xC0 == 0x80)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_item(words.stops - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_matching_bytes(_IS_SYMBOL.take(texts.data)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words, hashes),
    }


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_word = np.diff(np.searchsorted(words.starts, lines.stops), prepend=0) > 0
    text_indices = offsets_to_parent_indices(lines.offsets)[has_word]
    _, first_indices = np.unique(
        mix64(texts.hashes(lines)[has_word]) + mix64(text_indices), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    text_indices = offsets_to_parent_indices(words.offsets)
    window_hashes = compute_rolling_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    repeat_starts = starts[
        flag_duplicates(mix64(window_hashes[starts]) + mix64(text_indices[starts]))
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_per_item(is_repeated, words.offsets)


def _hash_ngrams_to_buckets(
    texts: TextBuffer, words: Spans, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets.

    A word identical to the previous one is replaced with a sentinel token, so the model learns
    consecutive repetition once rather than separately for each word.
    """
    is_repeat = np.append(False, np.diff(hashes) == 0)[: len(hashes)]
    is_repeat[words.offsets[words.offsets < len(hashes)]] = False
    word_tokens = np.where(is_repeat, 1, hashes).astype(np.uint32)
    for (tokens, offsets), orders, multiplier in (
        ((word_tokens, words.offsets), WORD_ORDERS, np.uint32(0x85EBCA6B)),
        (to_code_points(texts.strings()), CHARACTER_ORDERS, np.uint32(0x9E3779B1)),
    ):
        ngram_hashes = np.zeros(len(tokens), np.uint32)
        for order in range(1, max(orders) + 1):
            ngram_hashes = (
                np.roll(ngram_hashes ^ (ngram_hashes >> 15), -1) + tokens
            ) * multiplier
            if order in orders:
                buckets = ngram_hashes >> (32 - BUCKET_BITS)
                incomplete_starts = (offsets[1:, None] - np.arange(1, order)).ravel()
                buckets[incomplete_starts[incomplete_starts >= 0]] = _NULL_BUCKET
                yield buckets, offsets


def _compute_occurrence_weights(offsets: np.ndarray) -> np.ndarray:
    """Return the length-normalized weight of a single n-gram occurrence in each text."""
    return 1 / (np.diff(offsets) + _LENGTH_PRIOR)


@dataclass(frozen=True)
class _TrainingBatch:
    """A batch of training examples: their labels and a sparse (CSR) feature matrix.

    Parameter vectors hold one weight per bucket, followed by the bias.
    """

    targets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, targets: np.ndarray) -> _TrainingBatch:
        words = texts.words()
        flat_indices = []
        weights = []
        for buckets, offsets in _hash_ngrams_to_buckets(
            texts, words, texts.hashes(words)
        ):
            text_indices = offsets_to_parent_indices(offsets)[buckets != _NULL_BUCKET]
            flat_indices.append(
                text_indices * _NULL_BUCKET + buckets[buckets != _NULL_BUCKET]
            )
            weights.append(_compute_occurrence_weights(offsets)[text_indices])
        nonzero_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        values = np.bincount(inverse, np.concatenate(weights)).astype(np.float32)
        offsets = counts_to_offsets(
            np.bincount(nonzero_indices // _NULL_BUCKET, minlength=len(texts))
        )
        return cls(targets, nonzero_indices % _NULL_BUCKET, values, offsets)

    def margins(self, params: np.ndarray) -> np.ndarray:
        terms = params.take(self.buckets) * self.values
        return sum_per_item(terms, self.offsets, np.float64) + params[-1]


def _fit_logistic_regression(
    batches: list[_TrainingBatch], l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its parameter vector."""
    sample_weight = 1 / sum(len(batch.targets) for batch in batches)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = np.append(l2_penalty * params[:-1], 0)
        total_loss = gradient @ params / 2
        for batch in batches:
            sample_weights = np.full(len(batch.targets), sample_weight)
            loss, grad_margins = log_loss(
                batch.margins(params), batch.targets, sample_weights
            )
            terms = np.repeat(grad_margins, np.diff(batch.offsets)) * batch.values
            np.add.at(gradient, batch.buckets, terms)
            gradient[-1] += grad_margins.sum()
            total_loss += loss
        return total_loss, gradient

    return minimize_lbfgs(objective, np.zeros(_NULL_BUCKET + 1), steps=25)
