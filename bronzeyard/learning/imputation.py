"""Models that impute missing categories and estimated values.

Each model is trained on the rows where the field is present, with a fifth held out for evaluation.
It is saved as a Parquet table for inference on later batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    regexp_replace,
    trim,
    when,
)

from bronzeyard.core.scratch import materialize
from bronzeyard.functions.scalars import is_positive_amount, null_if_empty
from bronzeyard.functions.wording import words
from bronzeyard.learning import naive_bayes, ridge
from bronzeyard.sources.tables import Workspace

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5

CATEGORY_INPUTS = ["title", "description"]
_VALUE_CATEGORICAL_COLUMNS = ["category_raw", "currency_code", "country", "region"]
VALUE_INPUTS = [*CATEGORY_INPUTS, *_VALUE_CATEGORICAL_COLUMNS]

_LOG_RANGE = 700.0


@dataclass(frozen=True)
class ImputationResult:
    """The rows with predictions, the holdout evaluation report, and the model path, if any."""

    predictions: DataFrame
    report: DataFrame
    model_path: str | None


def tidy_label(text: Column | str) -> Column:
    """Lowercase and trim a label and collapse repeated spaces. Return null if it ends up empty."""
    return null_if_empty(regexp_replace(trim(lower(text)), " +", " "))


def _assign_split(target: Column) -> Column:
    is_held_out = col("delivery_id") % HOLDOUT_MODULUS == 0
    return when(target.isNull(), UNLABELLED).when(is_held_out, TEST).otherwise(TRAIN)


def _fit_and_save(
    fit: Callable[[DataFrame], DataFrame], train_df: DataFrame, path: str
) -> str | None:
    """Fit and save the model. Return its path, or None if there are no training rows."""
    if train_df.isEmpty():
        return None
    fit(train_df).write.parquet(path)
    return path


def impute_categories(listings: DataFrame, workspace: Workspace) -> ImputationResult:
    """Train a naive Bayes text classifier for ``category_raw`` and predict it for every row."""
    label = tidy_label("category_raw")
    labelled_df = listings.withColumns({"label": label, "split": _assign_split(label)})
    features_df = materialize(_with_text_features(labelled_df).drop(*CATEGORY_INPUTS))
    train_df = features_df.where(col("split") == TRAIN)
    path = _fit_and_save(
        naive_bayes.fit, train_df, workspace.new_path("Models/category")
    )
    predictions = _predict_categories(path, features_df)
    is_correct = (col("predicted_category") == col("label")).cast("int")
    report = predictions.where(col("split") == TEST).agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    return ImputationResult(
        predictions, workspace.store("category_model_report", report), path
    )


def predict_categories(model_path: str, listings: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with a title and a description."""
    return _predict_categories(model_path, _with_text_features(listings))


def _with_text_features(listings: DataFrame) -> DataFrame:
    return listings.withColumn("slots", naive_bayes.hash_words(words(*CATEGORY_INPUTS)))


def _predict_categories(model_path: str | None, df: DataFrame) -> DataFrame:
    output_column = "predicted_category"
    if model_path is None:
        return df.drop("slots").withColumn(output_column, lit(None).cast("string"))
    return naive_bayes.predict(
        df.sparkSession.read.parquet(model_path), df, output_column
    )


def impute_values(listings: DataFrame, workspace: Workspace) -> ImputationResult:
    """Fit a ridge regression on the log of ``estimated_value`` and predict every row's value."""
    known_value = when(
        is_positive_amount(col("estimated_value")), col("estimated_value")
    )
    labelled_df = listings.withColumns(
        {"known_value": known_value, "split": _assign_split(known_value)}
    )
    features_df = materialize(_with_value_features(labelled_df).drop(*VALUE_INPUTS))
    train_df = features_df.where(col("split") == TRAIN).withColumn(
        "target", log("known_value")
    )
    path = _fit_and_save(ridge.fit, train_df, workspace.new_path("Models/value"))
    predictions = materialize(_predict_values(path, features_df))

    train_median = train_df.agg(percentile_approx("target", 0.5)).scalar()
    errors = predictions.where(col("split") == TEST).select(
        F.abs(log("predicted_value") - log("known_value")).alias("model"),
        F.abs(train_median - log("known_value")).alias("baseline"),
    )
    report = errors.agg(
        count("*").alias("test_rows"),
        avg("model").alias("mean_log_error"),
        avg("baseline").alias("baseline_log_error"),
    )
    return ImputationResult(
        predictions, workspace.store("value_model_report", report), path
    )


def predict_values(model_path: str, listings: DataFrame) -> DataFrame:
    """Add a finite, positive ``predicted_value`` to rows with a source and the ``VALUE_INPUTS``."""
    return _predict_values(model_path, _with_value_features(listings))


def _with_value_features(listings: DataFrame) -> DataFrame:
    categoricals = [*map(tidy_label, ["source_system", *_VALUE_CATEGORICAL_COLUMNS])]
    tokens = array_distinct(words(*CATEGORY_INPUTS))
    return listings.withColumn("slots", ridge.hash_features(categoricals, tokens))


def _predict_values(model_path: str | None, df: DataFrame) -> DataFrame:
    value = lit(None).cast("double")
    if model_path is not None:
        log_value = ridge.prediction(df.sparkSession.read.parquet(model_path))
        value = exp(least(greatest(log_value, lit(-_LOG_RANGE)), lit(_LOG_RANGE)))
    return df.withColumn("predicted_value", value).drop("slots")
