"""Shared classifier training utilities: bounded sampling of labelled texts and logistic fitting."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators import join_summary

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of distinct, untruncated texts and their 0/1 labels to the driver.

    The sample has at most ``max_rows`` texts totalling at most ``max_bytes``. ``labels`` must have
    ``doc_id`` and the column named by ``label_col``. Rows with a null id or text, or a label other
    than 0 or 1, are ignored. Conflicting labels for a text are resolved by majority vote, with ties
    going to 1. Texts are sampled in hash order, so the sample doesn't depend on partitioning. With
    ``balanced``, each class gets half of both limits.
    """
    spark = docs.sparkSession
    texts_df = (
        docs.select("doc_id", "text").dropna().withColumn("lot", F.xxhash64("text"))
    )
    mean_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sizes_df = texts_df.select("doc_id", "lot", F.octet_length("text").alias("size"))
    candidates_df = (
        join_summary(sizes_df, mean_labels_df, ["doc_id"])
        .groupBy("lot")
        .agg(F.max("size").alias("size"), F.round(F.avg("label")).alias("label"))
    )
    strata = [[0], [1]] if balanced else [[0, 1]]
    label_by_hash: dict[int, float] = {}
    for stratum in strata:
        remaining_bytes = max_bytes // len(strata)
        stratum_df = candidates_df.filter(F.col("label").isin(stratum)).orderBy("lot")
        for text_hash, size, label in stratum_df.take(max_rows // len(strata)):
            if size <= remaining_bytes:
                label_by_hash[text_hash], remaining_bytes = (
                    label,
                    remaining_bytes - size,
                )
    sampled_hashes_df = spark.createDataFrame(
        pa.table({"lot": pa.array(list(label_by_hash), pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(sampled_hashes_df), "lot", "left_semi")
        .groupBy("lot")
        .agg(F.min(F.col("text").cast("binary")).alias("text"))
        .toArrow()
        .sort_by("lot")
    )
    targets = np.array(
        [label_by_hash[text_hash] for text_hash in sample["lot"].to_pylist()]
    )
    return sample["text"].combine_chunks(), targets


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its gradient with respect to the logits."""
    losses = np.logaddexp(0, logits) - targets * logits
    return float(weights @ losses), weights * (sigmoid(logits) - targets)


def minimize_lbfgs(objective: Objective, start: np.ndarray, steps: int) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    point = start
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for point_delta, grad_delta, curvature in reversed(history):
            alphas.append(point_delta @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            direction *= curvature / (grad_delta @ grad_delta)
        for point_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - grad_delta @ direction / curvature
            ) * point_delta
        for _ in range(30):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        curvature = direction @ (new_gradient - gradient)
        if curvature < 1e-14:
            break
        history.append((direction, new_gradient - gradient, curvature))
        point = point + direction
        value = new_value
        gradient = new_gradient
    return point


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps a raw score to a probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> Calibration:
        """Fit to held-out scores weighted by ``counts``. With no data, every score maps to 0.5.

        The 0/1 labels are smoothed with Laplace's rule of succession, so the parameters stay finite
        when the scores separate the classes perfectly.
        """
        counts = np.ones(len(scores)) if counts is None else counts
        positives = counts @ labels
        negatives = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_grad = log_loss(
                inputs @ params, targets, counts / max(positives + negatives, 1)
            )
            return loss, logit_grad @ inputs

        return cls(*minimize_lbfgs(objective, np.zeros(2), steps=100).tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
