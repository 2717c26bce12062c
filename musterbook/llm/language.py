"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams in the training texts. The counts are stored as sorted arrays per
language, and each text is assigned the language with the lowest per-character cross-entropy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.texts import (
    TextBuffer,
    iter_text_chunks,
    to_code_points,
    factorize,
    to_list_array,
    map_texts,
    mix64,
    counts_to_offsets,
    ranges,
    sum_per_item,
)
from musterbook.llm.training import Calibration
from musterbook.operators import join_summary
from musterbook.session import get_shuffle_partitions
from musterbook.storage import Scratch

UNDETERMINED = "und"

# An n-gram packs four 16-bit symbols into one integer, with the predicted one in the lowest bits.
NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_SEPARATOR_SYMBOL = 0x20

# One in N training texts is held out from the trial model and used for calibration.
_CALIBRATION_MODULUS = 8
# Weight, in symbols, of the pooled prior that smooths each language's baseline cross-entropy.
_PRIOR_SYMBOL_COUNT = 200
# Length in symbols at which the misfit score gets half weight; shorter texts are too noisy.
_HALF_WEIGHT_LENGTH = 20
# Segment length in symbols. A text can switch language between segments without being rejected.
_SEGMENT_LENGTH = 64
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class _NgramTable:
    """Lookup table from n-grams to values, backed by a sorted array of hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> _NgramTable:
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, sorted_hashes: np.ndarray, default: float) -> np.ndarray:
        idx = np.searchsorted(self.hashes[:-1], sorted_hashes)
        return np.where(self.hashes[idx] == sorted_hashes, self.values[idx], default)


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated Kneser-Ney: ``P(c | context) = discounted + backoff * P(c | shorter context)``.

    For each order starting at 1, ``shares`` holds the discounted probability of each n-gram and
    ``left_overs`` the backoff weight of each context. Order 1 backs off to a uniform distribution.
    """

    shares: list[_NgramTable]
    left_overs: list[_NgramTable]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct 4-gram counts; lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        for order in range(NGRAM_ORDER, 0, -1):
            n_singletons = np.sum(counts == 1) + 1
            n_doubletons = np.sum(counts == 2) + 1
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            contexts, context_idx = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append(
                _NgramTable.of(ngrams, (counts - discount) / totals[context_idx])
            )
            backoff_weights.append(
                _NgramTable.of(contexts, discount * np.bincount(context_idx) / totals)
            )
            ngrams, counts = np.unique(
                _get_last_symbols(ngrams, order - 1), return_counts=True
            )
        return cls(discounted_probs[::-1], backoff_weights[::-1])


def compute_ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return, per model, the probability of each 4-gram's last symbol given the first three."""
    probs = np.full((len(models), len(ngrams)), 2.0**-_SYMBOL_BITS)
    for order in range(NGRAM_ORDER):
        suffixes = _get_last_symbols(ngrams, order + 1)
        hashes, hash_idx = np.unique(mix64(suffixes), return_inverse=True)
        contexts, context_idx = np.unique(
            mix64(suffixes >> _SYMBOL_BITS), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.left_overs[order].get(contexts, 1.0)[context_idx]
            model_probs += model.shares[order].get(hashes, 0.0)[hash_idx]
    return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline cross-entropies, and the rejection calibration curve."""

    models: Mapping[str, CharacterModel]
    usual_entropies: np.ndarray
    calibration: Calibration
    alphabet: np.ndarray

    def identify(self, text: Column | str, min_score: float = 1 / 3) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy`` per text.

        ``lang_pred`` is the trained language that best fits the whole text, with ties broken by
        name, and ``cross_entropy`` is its bits per symbol. ``score`` is the calibrated probability
        that the prediction is correct. A text is ``rejected`` if it scores below ``min_score`` even
        when each segment uses its own best language, so a mix of trained languages is accepted. The
        default threshold treats a false rejection as twice as costly as a false acceptance.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If no
        language was trained, all other texts are also ``und`` but are not rejected. Each text is
        scored independently of other rows.
        """
        languages = pa.array([*self.models, UNDETERMINED])
        models = list(self.models.values())

        def predict_languages(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
            entropies, mixed_entropy, lengths = _compute_cross_entropies(
                self.alphabet, models, texts
            )
            best_idx = np.full(len(texts), len(models))
            rejected = lengths == 0
            min_entropy = np.full(len(texts), np.nan)
            score = np.zeros(len(texts))
            if models:
                valid = lengths > 0
                best_idx[valid], min_entropy[valid] = entropies[valid].argmin(
                    1
                ), entropies[valid].min(1)
                excess = (
                    np.stack([min_entropy[valid], mixed_entropy[valid]])
                    - self.usual_entropies[best_idx[valid]]
                )
                score[valid], mixed_score = self.calibration(
                    _compute_misfit_score(excess.clip(0), lengths[valid])
                )
                rejected[valid] = mixed_score < min_score
            return {
                "lang_pred": languages.take(best_idx),
                "score": score,
                "rejected": rejected,
                "cross_entropy": pa.array(min_entropy, from_pandas=True),
            }

        schema = (
            "lang_pred string, score double, rejected boolean, cross_entropy double"
        )
        return map_texts(text, predict_languages, schema, _CHUNK_BYTES)


def fit_language_identifier(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_rows: int = 20_000,
    max_bytes: int = 20_000_000,
) -> LanguageIdentifier:
    """Train on at most ``max_rows`` labelled texts and ``max_bytes`` bytes, without n-gram pruning.

    The budget is split evenly across languages, and any share unused by a rare language goes to the
    others. Texts are never truncated and count once per distinct label. Rows without a label or
    without letters contribute nothing; if there are no other rows, no language is trained.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string"), F.col(text).cast("binary")
    ).toDF("lang", "text")
    is_holdout = F.pmod(F.xxhash64("text"), _CALIBRATION_MODULUS) == 0
    sample_df = _sample_balanced_by_language(
        labelled_df.dropna(), max_rows, max_bytes
    ).withColumn("set_aside", is_holdout)
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.table(sample_df)
        counts = _count_ngrams(sample_df)
        models = _estimate_models(counts, "count")
        examples_df = _build_calibration_examples(
            sample_df.where("set_aside"), _estimate_models(counts, "trial")
        )
        baseline_entropies, calibration = _calibrate(
            examples_df.toArrow(), list(models)
        )
    return LanguageIdentifier(
        models, baseline_entropies, calibration, _build_alphabet()
    )


def _sample_balanced_by_language(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts by hash, with roughly equal bytes per language."""
    spark = labelled_df.sparkSession
    hashed_df = labelled_df.withColumn("lot", F.xxhash64("lang", "text"))
    sizes_df = hashed_df.select(
        "lang", "lot", F.length("text").alias("size")
    ).distinct()
    totals_df = sizes_df.groupBy("lang").agg(F.sum("size").alias("total"))
    estimated_offset = (F.col("lot") / 2.0**64 + 0.5) * F.col("total")
    candidates_df = (
        join_summary(sizes_df, totals_df, ["lang"])
        .orderBy(estimated_offset, "lot")
        .select("lot", "size")
    )
    sampled_keys, remaining_bytes = [], max_bytes
    for key, size in candidates_df.take(max_rows):
        if size <= remaining_bytes:
            sampled_keys.append(key)
            remaining_bytes -= size
    keys_df = spark.createDataFrame(
        pa.table({"lot": pa.array(sampled_keys, pa.int64())})
    )
    sample_df = hashed_df.join(F.broadcast(keys_df), "lot", "left_semi").distinct()
    n_chunks = (max_bytes - remaining_bytes) // _CHUNK_BYTES + 1
    return sample_df.repartition(min(n_chunks, get_shuffle_partitions(spark)))


@cache
def _build_alphabet() -> np.ndarray:
    """Map each code point to a symbol: lowercase for letters, the separator for everything else.

    Letters that don't fit in 16 bits share the 2048 surrogate values, which never occur in text.
    """
    symbols = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(symbols)))):
        lower = ord(letter.lower()[0])
        symbols[ord(letter)] = (
            lower if lower < 2**_SYMBOL_BITS else 0xD800 + lower % 2048
        )
    return symbols


def _get_last_symbols(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_SYMBOL_BITS * count) - 1)


def _extract_ngrams(
    alphabet: np.ndarray, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each letter or word-final separator, and per-text offsets."""
    code_points, offsets = to_code_points([f"{string} " for string in texts.strings()])
    symbols = alphabet.take(code_points)
    is_letter = symbols != _SEPARATOR_SYMBOL
    keep_mask = is_letter | np.roll(is_letter, 1)
    offsets = np.searchsorted(np.flatnonzero(keep_mask), offsets)
    symbols = symbols[keep_mask]
    ngrams = np.empty((len(symbols), NGRAM_ORDER), "<u2")
    for lag in range(NGRAM_ORDER):
        ngrams[:, lag] = np.roll(symbols, lag)
        padding_idx = (offsets[:-1, None] + np.arange(lag)).ravel()
        ngrams[padding_idx[padding_idx < len(symbols)], lag] = _SEPARATOR_SYMBOL
    return ngrams.view("<u8").ravel(), offsets


def _compute_cross_entropies(
    alphabet: np.ndarray, models: list[CharacterModel], texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's per-model cross-entropies, mixed-language cross-entropy and length.

    Cross-entropies are in bits per symbol. The mixed value uses the best model for each segment.
    """
    ngrams, offsets = _extract_ngrams(alphabet, texts)
    unique_ngrams, ngram_idx = factorize(ngrams)
    lengths = np.diff(offsets)
    n_segments = np.maximum(lengths // _SEGMENT_LENGTH, 1)
    segment_offsets = np.append(
        np.repeat(offsets[:-1], n_segments) + _SEGMENT_LENGTH * ranges(0, n_segments),
        len(ngrams),
    )
    bits = np.empty((len(segment_offsets) - 1, len(models)))
    for model_idx, neg_log_probs in enumerate(
        -np.log2(compute_ngram_probabilities(models, unique_ngrams))
    ):
        bits[:, model_idx] = sum_per_item(
            neg_log_probs.take(ngram_idx), segment_offsets, np.float64
        )
    bits = np.column_stack([bits, bits.min(axis=1, initial=np.inf)])
    entropies = (
        np.add.reduceat(bits, counts_to_offsets(n_segments)[:-1])
        / np.maximum(lengths, 1)[:, None]
    )
    return entropies[:, :-1], entropies[:, -1], lengths


def _count_ngrams(sample_df: DataFrame) -> pa.Table:
    """Count 4-grams per language, over all texts (``count``) and without holdouts (``trial``)."""
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_ngrams_in_batches, _build_alphabet()),
        "lang string, gram long, count long, trial long",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "trial"))
    return partial_counts_df.groupBy("lang", "gram").agg(*sum_exprs).toArrow()


def _count_ngrams_in_batches(
    alphabet: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = set(zip(batch["lang"].to_pylist(), batch["set_aside"].to_pylist()))
        for lang, is_holdout in sorted(groups):
            mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["set_aside"], is_holdout)
            )
            for _, texts in iter_text_chunks(batch["text"].filter(mask), _CHUNK_BYTES):
                ngrams, counts = np.unique(
                    _extract_ngrams(alphabet, texts)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "count": counts,
                        "trial": np.zeros_like(counts) if is_holdout else counts,
                    }
                )


def _estimate_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    nonzero_counts = counts.filter(pc.greater(counts[count_col], 0))
    models = {}
    for lang in sorted(nonzero_counts["lang"].unique().to_pylist()):
        lang_counts = nonzero_counts.filter(pc.equal(nonzero_counts["lang"], lang))
        ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
        models[lang] = CharacterModel.estimate(
            ngrams, lang_counts[count_col].to_numpy()
        )
    return models


def _compute_misfit_score(excess_entropy: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return the cross-entropy above the language's baseline, down-weighted for short texts."""
    return excess_entropy * length / (length + _HALF_WEIGHT_LENGTH)


def _build_calibration_examples(
    holdout_df: DataFrame, models: Mapping[str, CharacterModel]
) -> DataFrame:
    """Build a positive and a negative example (``model``, ``bits`` per symbol) per held-out text.

    The positive example uses the model of the text's own language. The negative example uses the
    best other model, simulating a language that is missing from the training data.
    """
    alphabet = _build_alphabet()
    languages = F.lit(list(models)).cast("array<string>")

    def score_texts(texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        entropies, _, lengths = _compute_cross_entropies(
            alphabet, list(models.values()), texts
        )
        offsets = np.arange(len(texts) + 1) * len(models)
        return {"bits": to_list_array(entropies.ravel(), offsets), "length": lengths}

    scores = map_texts(
        "text", score_texts, "bits array<double>, length long", _CHUNK_BYTES
    )
    ranked_models = F.array_sort(F.arrays_zip("bits", "model"))
    positive = F.get(F.filter(ranked_models, lambda x: x["model"] == F.col("lang")), 0)
    negative = F.get(F.filter(ranked_models, lambda x: x["model"] != F.col("lang")), 0)
    examples = F.when(F.col("length") > 0, F.array_compact(F.array(positive, negative)))
    return (
        holdout_df.select("lang", scores.alias("measured"))
        .select("lang", "measured.*", languages.alias("model"))
        .select("lang", "length", F.inline(examples))
        .selectExpr("model", "bits", "length", "int(lang = model) AS fits")
    )


def _calibrate(
    examples: pa.Table, languages: list[str]
) -> tuple[np.ndarray, Calibration]:
    """Fit each language's baseline cross-entropy and the curve from misfit score to probability.

    Languages with few or no positive examples shrink towards the pooled baseline. Two anchor points,
    a perfect fit and a chance-level fit, are added so that a curve can always be fitted.
    """
    model_idx = pc.index_in(
        examples["model"], pa.array(languages, pa.string())
    ).to_numpy()
    bits, length, is_positive = (
        examples[name].to_numpy() for name in ("bits", "length", "fits")
    )
    n_symbols = np.bincount(model_idx, is_positive * length, len(languages))
    total_bits = np.bincount(model_idx, is_positive * length * bits, len(languages))
    pooled_entropy = total_bits.sum() / max(n_symbols.sum(), 1)
    baselines = (
        (total_bits + _PRIOR_SYMBOL_COUNT * pooled_entropy)
        / (n_symbols + _PRIOR_SYMBOL_COUNT)
    ).round(6)
    misfit_scores = _compute_misfit_score(
        (bits - baselines[model_idx]).clip(0), length
    ).round(2)
    points = np.vstack(
        [np.column_stack([misfit_scores, is_positive]), (0, 1), (_SYMBOL_BITS, 0)]
    )
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    return baselines, Calibration.fit(*unique_points.T, counts)
