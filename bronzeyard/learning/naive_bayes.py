"""Complement naive Bayes (Rennie et al., 2003) for any number of labels.

The model is a table of counts. The complement form avoids majority-class bias on small datasets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    greatest,
    isnotnull,
    pmod,
    transform,
    when,
    xxhash64,
)

from bronzeyard.core.scratch import materialize, workspace

# Number of buckets that tokens are hashed into.
NUM_FEATURES = 2**16
# Approximate number of labels scored per pass, which bounds the memory used by each task.
LABELS_PER_PASS = 100


def hash_words(tokens: Column) -> Column:
    """Hash an array of tokens to distinct feature indices."""
    return array_distinct(
        transform(tokens, lambda token: pmod(F.hash(token), NUM_FEATURES))
    )


def fit(examples: DataFrame) -> DataFrame:
    """Compute the ``count`` per label and feature ``slot`` from rows of ``label`` and ``slots``."""
    return (
        examples.withColumn("slot", explode_outer("slots"))
        .groupBy("label", "slot")
        .count()
    )


def predict(counts: DataFrame, df: DataFrame, output_column: str) -> DataFrame:
    """Replace ``slots`` with the most likely label, breaking ties by highest label token count."""
    totals = (
        counts.dropna().groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    smoothed = 1 + np.bincount(
        totals["slot"].to_numpy(), totals["count"].to_numpy(), NUM_FEATURES
    )
    num_passes = math.ceil(counts.select("label").distinct().count() / LABELS_PER_PASS)
    by_label = counts.groupBy("label").agg(
        collect_list(when(isnotnull("slot"), array("slot", "count"))).alias("counts")
    )
    with workspace(df.sparkSession) as space:
        for pass_idx in range(num_passes):
            labels = by_label.where(
                pmod(xxhash64("label"), num_passes) == pass_idx
            ).toArrow()
            best = _best_label(labels.sort_by("label"), smoothed)
            if pass_idx:
                df, best = space.store(df), greatest(output_column, best)
            df = df.withColumn(output_column, best)
        return materialize(
            df.drop("slots").withColumn(output_column, col(output_column).label)
        )


def _best_label(labels: pa.Table, smoothed_totals: np.ndarray) -> Column:
    label_names = pa.array([None, *labels["label"].to_pylist()], pa.string())
    counts = [
        entry.values.flatten().to_numpy().reshape(-1, 2).T for entry in labels["counts"]
    ]
    token_totals = np.array([0, *[entry[1].sum() for entry in counts]])

    @arrow_udf("score double, words long, label string")
    def predict_batch(slots: pa.Array) -> pa.Array:
        feature_idx = slots.flatten().to_numpy()
        row_idx = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
        best_scores = np.full(len(slots), -np.inf)
        best_idx = np.zeros(len(slots), np.int64)
        for label_idx in np.argsort(token_totals[1:], kind="stable"):
            complement = smoothed_totals - np.bincount(
                *counts[label_idx], len(smoothed_totals)
            )
            scores = np.bincount(
                row_idx, -np.log(complement / complement.sum())[feature_idx], len(slots)
            )
            best_idx[scores >= best_scores] = label_idx + 1
            best_scores = np.maximum(best_scores, scores)
        fields = [best_scores, token_totals[best_idx], label_names.take(best_idx)]
        return pa.StructArray.from_arrays(fields, ["score", "words", "label"])

    return predict_batch("slots")
