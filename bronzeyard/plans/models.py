"""Jobs that train models on the feeds and history. Each saves its model alongside a report."""

from pyspark.sql import DataFrame, SparkSession

from bronzeyard.core.scratch import materialize
from bronzeyard.learning import batch_anomalies, duplicate_matches, imputation
from bronzeyard.operators.deliveries import get_latest_rows
from bronzeyard.schemas import SOURCE_RECORD_KEY
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import Workspace


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each opportunity's category from its text to impute missing categories."""
    columns = [*imputation.CATEGORY_INPUTS, "category_raw"]
    listings = get_latest_rows(Inputs(spark, data_dir).opportunities, columns)
    result = imputation.impute_categories(listings, Workspace.scratch(spark))
    return result.predictions.select(
        *SOURCE_RECORD_KEY, "label", "split", "predicted_category"
    )


def learn_missing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each opportunity's value from its other fields to impute missing values."""
    columns = [*imputation.VALUE_INPUTS, "estimated_value"]
    listings = get_latest_rows(Inputs(spark, data_dir).opportunities, columns)
    result = imputation.impute_values(listings, Workspace.scratch(spark))
    return result.predictions.select(
        *SOURCE_RECORD_KEY, "known_value", "split", "predicted_value"
    )


def learn_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that similar listings with no shared hint are the same tender."""
    listings = get_latest_rows(
        Inputs(spark, data_dir).opportunities, duplicate_matches.MATCH_INPUTS
    )
    return duplicate_matches.match_listings(
        materialize(listings), Workspace.scratch(spark)
    ).pairs


def learn_batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch by its largest deviation from its sources' baselines."""
    inputs = Inputs(spark, data_dir)
    metrics = materialize(
        batch_anomalies.compute_delivery_metrics(inputs.records, inputs.audit)
    )
    baselines = batch_anomalies.learn_baselines(metrics)
    stored_baselines = Workspace.scratch(spark).store("delivery_baselines", baselines)
    return batch_anomalies.score_batches(metrics, stored_baselines)
