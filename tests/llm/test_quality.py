"""Quality classifier tests. Low-quality samples are synthetic, deliberately corrupted text."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from bronzeyard.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def sample_text(n: int) -> str:
    text = random_text(n, 40 + n)
    return [text, text, text.replace(" ", "### "), "spam " * (20 + n)][n % 4]


def test_scores_match_reference_formula(spark):
    texts = [*map(sample_text, range(120)), *EDGE_CASE_TEXTS, random_text(0, 200_000)]
    features_df = quality.extract_document_features(
        documents(spark, [*enumerate(texts)])
    )
    labels = [(n, int(n % 4 < 2)) for n in range(99)]
    labels_df = table(
        spark, [*labels, labels[0], (100, None), (101, 7), (None, 1)], LABELS_SCHEMA
    )
    model = quality.fit_quality(features_df, labels_df, pooling=0.2, shrinkage=0.1)
    scored = collect_tuples(
        features_df.withColumn("score", model.score(spark, col("statistics")))
    )

    features = np.array([statistics for _, statistics, _ in scored])
    classes = [
        features[[n for n, label in labels if label == target]] for target in (0, 1)
    ]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 99
    )
    diagonal = np.diag(0.1 * features[:99].var(axis=0) + quality.MIN_VARIANCE)
    log_probs = []
    for samples in classes:
        covariance = (
            0.9 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov) + diagonal
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_probs.append(
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_probs[1] - np.logaddexp(*log_probs))
    assert [score for _, _, score in scored] == pytest.approx(
        expected, rel=1e-5, abs=1e-300
    )


def test_quality_filter_generalizes_to_unseen_documents(spark):
    rows = [(n, sample_text(n)) for n in [*range(200), 196]] + [
        (None, random_text(1, 90))
    ]
    input_df = documents(spark, rows)
    labels_df = table(spark, [(n, int(n % 4 < 2)) for n in range(100)], LABELS_SCHEMA)
    filtered_df = quality.filter_by_quality(
        input_df,
        quality.fit_quality(quality.extract_document_features(input_df), labels_df),
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (None,),
        *sorted((n,) for n, _ in rows[:-1] if n % 4 < 2),
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(0, 1)], 2 / 3), ([(0, 0)], 1 / 3), ([(0, 0), (1, 1)], 1 / 2)],
)
def test_falls_back_to_class_prior_with_too_few_examples(spark, labels, score):
    features_df = quality.extract_document_features(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS)])
    )
    model = quality.fit_quality(features_df, table(spark, labels, LABELS_SCHEMA))
    actual = collect_tuples(
        features_df.select(model.score(spark, col("statistics")).alias("score"))
    )
    assert actual == [(pytest.approx(score),)] * len(EDGE_CASE_TEXTS)
