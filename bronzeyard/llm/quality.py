"""A quality classifier: regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each text is represented by 12 features, transformed to be approximately normal. Each class is
modelled as a multivariate Gaussian, and the score is derived from the difference in log densities.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr

from bronzeyard.llm.batches import make_text_udf, ship_package
from bronzeyard.llm.vectors import as_matrix

# Counts are log-transformed, and ratios use the arcsine square root transform.
COUNT_FEATURES = ("words", "word_bytes", "line_words")
RATIO_FEATURES = (
    *("capitals", "digits", "stops", "symbols"),
    *("short_words", "repeated_words", "top_word", "repeated_pairs", "repeated_lines"),
)
NUM_FEATURES = len(COUNT_FEATURES) + len(RATIO_FEATURES)
# Pseudocount added to each ratio's denominator to avoid extreme values for very short texts.
SMOOTHING = 4
# Variance floor in every direction, even if all texts in a class have identical features.
MIN_VARIANCE = 1e-4

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _PUNCTUATION,
            set(string.punctuation) - set(_PUNCTUATION),
        )
    ],
    float,
)


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the Cholesky factor of its covariance, computed once for all tasks."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return -(whitened**2).sum(axis=0) / 2 - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    ``classes`` holds the Gaussians for labels 0 and 1, or is empty if either label had no examples.
    """

    prior_log_odds: float
    classes: tuple[Gaussian, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        for sign, gaussian in zip((-1, 1), self.classes):
            log_odds += sign * gaussian.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, spark: SparkSession, features: Column) -> Column:
        """Return the probability of label 1 for a feature column from ``text_statistics``."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(as_matrix(batch, NUM_FEATURES)))

        ship_package(spark)
        return arrow_udf(predict_proba, "double")(features)


def text_statistics(spark: SparkSession, text: str = "text") -> Column:
    """Compute the transformed ``COUNT_FEATURES`` and ``RATIO_FEATURES`` over the full text.

    Null is treated as empty text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array([*map(_describe, texts.to_pylist())], pa.list_(pa.float64()))

    return make_text_udf(spark, extract_features, "array<double>")(text)


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector for each row."""
    return documents.select(
        "doc_id", text_statistics(documents.sparkSession).alias("statistics")
    )


def fit_quality(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit on the ``extract_document_features`` rows whose ``quality`` in ``labels`` is 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of the overall variances by ``shrinkage``. Only per-class moments are collected.

    Null ids and other labels are ignored. Labels are deduplicated, but duplicate documents each
    count. If either class has no examples, every text is scored with the smoothed proportion of
    label 1, which is 0.5 when there are no examples at all.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    terms = ["1D", *[f"statistics[{i}]" for i in range(NUM_FEATURES)]]
    sum_exprs = [f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)]
    totals = (
        features.join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(array(*map(expr, sum_exprs)))
    )
    moments, (rows, columns) = np.zeros(
        (2, NUM_FEATURES + 1, NUM_FEATURES + 1)
    ), np.triu_indices(NUM_FEATURES + 1)
    for label, values in totals.collect():
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values

    class_counts = moments[:, 0, 0]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not class_counts.all():
        return QualityModel(prior_log_odds, ())
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    diagonal = np.diag(shrinkage * variances + MIN_VARIANCE)
    shrunk = [
        (1 - shrinkage) * (cov + pooling * (pooled - cov)) + diagonal
        for cov in covariances
    ]
    return QualityModel(
        prior_log_odds, tuple(map(Gaussian, means, np.linalg.cholesky(shrunk)))
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Preserves all columns and doesn't shuffle."""
    spark = documents.sparkSession
    return documents.where(model.score(spark, text_statistics(spark)) >= threshold)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def _describe(text: bytes) -> list[float]:
    words = text.split()
    lines = [*filter(bytes.strip, text.splitlines())]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    total_word_bytes = int(word_lengths.sum())
    byte_class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    counts = [
        len(words),
        total_word_bytes / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    ratios = [
        *[(count, total_word_bytes) for count in byte_class_counts.tolist()],
        (np.count_nonzero(word_lengths <= 3), len(words)),
        (len(words) - len(word_counts), len(words)),
        (max(word_counts.values(), default=1) - 1, len(words)),
        (max(len(words) - 1, 0) - len(set(pairwise(words))), len(words)),
        (len(lines) - len(set(lines)), len(lines)),
    ]
    transformed_ratios = [
        math.asin(math.sqrt(count / (total + SMOOTHING))) for count, total in ratios
    ]
    return [*map(math.log1p, counts), *transformed_ratios]
