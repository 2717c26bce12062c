"""Logistic regression on categorical features, with ROC AUC evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators import count_per_key
from musterbook.storage import materialize

# Far more hash buckets than categories, so that collisions are rare.
NUM_HASH_FEATURES = 2**13

# L2 (ridge) penalty, in units of training examples. It shrinks rare categories toward the mean.
L2_PENALTY = 2.0


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the bucket index: the number of boundaries at or below ``value``, or -1 for null."""
    return F.coalesce(
        sum((value >= boundary).cast("int") for boundary in boundaries), F.lit(-1)
    )


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit the boolean ``label`` on ``train_df`` and add its ``probability`` to ``scoring_df``.

    Training rows with identical features and label are first aggregated into weighted rows. The
    solver iterates over those, so the input is scanned only once regardless of its size. Unless
    both classes are present, no model is fitted and every row gets the smoothed base rate.
    """
    weighted_df = materialize(count_per_key(train_df, [*features, label], "weight"))
    class_counts = dict(weighted_df.groupBy(label).sum("weight").collect())
    num_examples = sum(class_counts.values())
    if len(class_counts) < 2:
        return scoring_df.withColumn(
            "probability", F.lit((class_counts.get(True, 0) + 1) / (num_examples + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY / num_examples
    )
    labelled_df = weighted_df.withColumn("label", F.col(label).cast("int"))
    model = estimator.fit(hasher.transform(labelled_df))
    scored_df = model.transform(hasher.transform(scoring_df))
    return scored_df.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(scored_df: DataFrame, label: str) -> float | None:
    """Compute ROC AUC: the chance that a positive outranks a negative, with ties counting as half.

    ``probability`` is rounded to three decimals to bound the histogram collected to the driver.
    Returns ``None`` unless both classes are present.
    """
    histogram_df = scored_df.groupBy(F.round("probability", 3)).agg(
        F.count_if(F.col(label)), F.count_if(~F.col(label))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
